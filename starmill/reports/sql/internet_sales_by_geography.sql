WITH sold AS (
    SELECT sales_order_id, order_day, customer_id, total_due, count(*) AS line_count
    FROM channel_lines
    WHERE channel = 'internet'
    GROUP BY ALL
)
SELECT year(order_day)::INT AS year, coalesce(country, '(none)') AS country,
       coalesce(state, '(none)') AS state, coalesce(city, '(none)') AS city, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, sum(line_count)::BIGINT AS line_count,
       coalesce(sum(total_due), 0) AS total
FROM sold
LEFT JOIN customer_sightings ON customer_pk = customer_id AND is_latest
GROUP BY ALL
