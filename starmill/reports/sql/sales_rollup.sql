WITH by_period AS (
    SELECT *, unnest(['all', strftime(order_day, '%Y'), strftime(order_day, '%Y-%m'),
                      strftime(order_day, '%Y-Q') || quarter(order_day)]) AS period
    FROM channel_lines
    LEFT JOIN product_catalog USING (product_id)
), by_level AS (
    SELECT *, unnest([true, false]) AS by_category FROM by_period
)
SELECT channel, period, by_category,
       if(by_category, coalesce(category, '(none)'), '(all)') AS category,
       count(*) AS line_count, count(DISTINCT sales_order_id) AS orders,
       coalesce(sum(amount), 0) AS revenue
FROM by_level
GROUP BY ALL
