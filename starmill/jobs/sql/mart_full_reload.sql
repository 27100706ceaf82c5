SELECT channel, sales_order_id AS sale_pk, date_key, count(*) AS fact_rows,
       order_date < TIMESTAMP '2010-01-01' OR modified_date >= TIMESTAMP '2013-01-01' AS added
FROM all_channel_orders
JOIN order_details USING (sales_order_id)
WHERE order_date >= TIMESTAMP '2000-01-01'
GROUP BY ALL
