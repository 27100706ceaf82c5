SELECT date_trunc('month', order_day)::DATE AS month, product_id, count(*) AS line_count,
       count(DISTINCT sales_order_id) AS orders, coalesce(sum(order_qty), 0)::BIGINT AS quantity,
       coalesce(sum(amount), 0) AS revenue,
       max(modified_date) >= TIMESTAMP '2013-01-01' AS refreshed
FROM recent_lines
WHERE product_id IS NOT NULL
GROUP BY ALL
