WITH runs AS (
    SELECT run_ts,
           greatest(TIMESTAMP '2000-01-01',
                    (SELECT date_trunc('second', max(order_date))
                     FROM order_headers
                     WHERE modified_date < run_before)) AS watermark
    FROM (VALUES (TIMESTAMP '2012-01-01', NULL),
                 (TIMESTAMP '2013-01-01', TIMESTAMP '2012-01-01'),
                 (TIMESTAMP '2015-01-01', TIMESTAMP '2013-01-01')) schedule (run_ts, run_before)
)
SELECT channel, sales_order_id AS sale_pk, date_key,
       count(DISTINCT sales_order_detail_id) AS fact_rows, max(run_ts) AS load_ts
FROM all_channel_orders
JOIN order_details USING (sales_order_id)
JOIN runs ON modified_date < run_ts AND order_date >= watermark
GROUP BY ALL
