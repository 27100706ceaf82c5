WITH revenues AS (
    SELECT channel, year(order_day)::INT AS year, coalesce(category, '(none)') AS category,
           product_id, product_name, coalesce(sum(amount), 0) AS revenue
    FROM channel_lines
    JOIN product_catalog USING (product_id)
    GROUP BY ALL
)
SELECT channel, year, category,
       row_number() OVER (
           PARTITION BY channel, year, category ORDER BY revenue DESC, product_id
       )::INT AS position,
       product_id, product_name, revenue
FROM revenues
QUALIFY position <= 10
