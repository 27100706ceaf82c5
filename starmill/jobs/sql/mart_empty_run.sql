SELECT 6 AS header_only_extracts, 0::BIGINT AS rows_extracted, 0::BIGINT AS rows_loaded,
       'OK' AS last_status, 'Loaded 0 rows' AS last_message,
       (SELECT date_trunc('second', max(order_date)) FROM recent_orders) AS last_run,
       count(*) FILTER (channel = 'internet') AS internet_rows,
       count(*) FILTER (channel = 'reseller') AS reseller_rows
FROM channel_lines
