WITH counts AS (
    SELECT run_ts, count(customer_pk) AS incoming,
           count(*) FILTER (tracked <> tracked_before) AS closed,
           count(customer_pk) FILTER (tracked IS DISTINCT FROM tracked_before) AS inserted
    FROM (SELECT DISTINCT run_ts FROM landed_customers)
    LEFT JOIN customer_sightings USING (run_ts)
    GROUP BY run_ts
)
SELECT *, closed + inserted AS affected,
       (SELECT count(DISTINCT customer_id) FROM landed_customers l WHERE l.run_ts <= c.run_ts)
           AS current_rows
FROM counts c
