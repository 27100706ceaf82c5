WITH runs AS (
    SELECT run_ts,
           greatest(TIMESTAMP '2000-01-01',
                    (SELECT date_trunc('second', max(order_date))
                     FROM order_headers
                     WHERE modified_date < run_before)) AS watermark
    FROM (VALUES (TIMESTAMP '2012-01-01', NULL),
                 (TIMESTAMP '2013-01-01', TIMESTAMP '2012-01-01'),
                 (TIMESTAMP '2015-01-01', TIMESTAMP '2013-01-01')) schedule (run_ts, run_before)
), seen AS (
    SELECT run_ts, watermark, sales_order_id, order_date,
           order_date >= watermark - INTERVAL 30 DAY AS is_taken
    FROM runs
    LEFT JOIN order_headers ON modified_date < run_ts
), traced AS (
    SELECT *, min(run_ts) FILTER (is_taken) OVER (PARTITION BY sales_order_id) AS first_taken,
           (SELECT count(*) FROM order_details d WHERE d.sales_order_id = s.sales_order_id)
               AS line_count
    FROM seen s
)
SELECT run_ts, watermark, count(*) FILTER (is_taken) AS taken_orders,
       count(*) FILTER (first_taken = run_ts) AS new_orders,
       count(*) FILTER (first_taken = run_ts AND order_date < watermark) AS recovered_orders,
       count(order_date) FILTER (first_taken IS NULL OR first_taken > run_ts) AS missed_orders,
       coalesce(sum(line_count) FILTER (is_taken), 0)::BIGINT AS taken_lines
FROM traced
GROUP BY ALL
