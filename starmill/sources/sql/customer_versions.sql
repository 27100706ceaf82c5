-- The history that all landed runs give.
SELECT customer_pk, customer_name, email, city, state, country, run_ts AS start_date,
       lead(run_ts) OVER in_time AS end_date, lead(run_ts) OVER in_time IS NULL AS is_current
FROM customer_sightings
WHERE tracked IS DISTINCT FROM tracked_before
WINDOW in_time AS (PARTITION BY customer_pk ORDER BY run_ts)
