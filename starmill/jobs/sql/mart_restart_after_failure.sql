WITH attempts (attempt, since, until, last_status) AS (
    VALUES (1, TIMESTAMP '2010-01-01', TIMESTAMP '2013-01-01', 'OK'),
           (2, TIMESTAMP '2013-01-01', TIMESTAMP '2013-01-01', 'ERROR'),
           (3, TIMESTAMP '2013-01-01', TIMESTAMP 'infinity', 'OK')
)
SELECT attempt, count(DISTINCT order_day) AS date_rows, count(DISTINCT account_id) AS customer_rows,
       count(sales_order_detail_id) FILTER (online_order_flag) AS internet_rows,
       count(sales_order_detail_id) FILTER (store_id IS NOT NULL) AS reseller_rows,
       date_trunc('second', max(order_date)) AS last_run, last_status,
       count(sales_order_detail_id) FILTER (order_date >= since AND online_order_flag)
           + count(sales_order_detail_id) FILTER (order_date >= since AND store_id IS NOT NULL)
           AS rows_loaded,
       if(last_status = 'OK', 'Loaded ' || rows_loaded || ' rows', 'stopped') AS last_message
FROM attempts
LEFT JOIN recent_orders ON order_date < until
LEFT JOIN order_details USING (sales_order_id)
GROUP BY attempt, last_status
