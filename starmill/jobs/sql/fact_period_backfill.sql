WITH marked AS (
    SELECT *, modified_date >= TIMESTAMP '2013-01-01' AS came_late,
           order_day BETWEEN DATE '2012-10-01' AND DATE '2012-12-31' AS in_period
    FROM channel_lines
)
SELECT channel, date_trunc('month', order_day)::DATE AS month, count(*) AS fact_rows,
       count(DISTINCT sales_order_id) AS orders, count(*) FILTER (came_late) AS added_rows,
       if(in_period, TIMESTAMP '2015-01-01', TIMESTAMP '2013-01-01') AS load_ts
FROM marked
WHERE in_period OR NOT came_late
GROUP BY ALL
