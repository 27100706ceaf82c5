-- Every order once per channel that it belongs to.
SELECT 'internet' AS channel, * FROM all_orders WHERE online_order_flag
UNION ALL
SELECT 'reseller' AS channel, * FROM all_orders WHERE store_id IS NOT NULL
