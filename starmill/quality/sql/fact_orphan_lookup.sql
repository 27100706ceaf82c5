WITH misses AS (
    SELECT 'product' AS dimension, product_id AS natural_key, *
    FROM channel_lines
    WHERE product_id NOT IN (SELECT product_id FROM products)
    UNION ALL
    SELECT 'customer', customer_id, *
    FROM channel_lines
    WHERE channel = 'internet' AND account_id IS NULL
)
SELECT channel, dimension, natural_key, count(*) AS fact_rows,
       count(DISTINCT sales_order_id) AS orders, min(order_day) AS first_day,
       max(order_day) AS last_day
FROM misses
WHERE natural_key IS NOT NULL
GROUP BY ALL
