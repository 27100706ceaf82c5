SELECT channel, sales_order_id AS sale_pk, date_key, total_due AS total, count(*) AS fact_rows,
       false AS revised
FROM channel_lines
WHERE sales_order_id NOT IN (SELECT order_id FROM newest_headers)
GROUP BY ALL
UNION ALL
SELECT channel, order_id, strftime(order_date, '%Y%m%d')::INT, totaldue, count(*), true
FROM landed_channel_orders
JOIN order_details ON sales_order_id = order_id
GROUP BY ALL
