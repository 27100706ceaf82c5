-- Each landed order once per channel that its newest header puts it in.
SELECT 'internet' AS channel, * FROM newest_headers WHERE online_order
UNION ALL
SELECT 'reseller' AS channel, * FROM newest_headers WHERE store_id <> 0
