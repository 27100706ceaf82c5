WITH placed AS (
    SELECT coalesce(code_name, '(none)') AS territory, order_day AS day, sales_order_id, sub_total
    FROM recent_orders
    LEFT JOIN code_lists ON code_id = territory_id
), calendar AS (
    SELECT territory,
           unnest(generate_series((SELECT min(day) FROM placed), (SELECT max(day) FROM placed),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT territory FROM placed)
), daily AS (
    SELECT territory, day, count(sales_order_id) AS orders, coalesce(sum(sub_total), 0) AS sales
    FROM calendar
    LEFT JOIN placed USING (territory, day)
    GROUP BY ALL
)
SELECT *, sum(sales) OVER (PARTITION BY territory ORDER BY day ROWS 27 PRECEDING) AS sales_28_days
FROM daily
