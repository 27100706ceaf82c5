WITH landed AS (
    SELECT customer_pk, customer_name, email, city, state, country, run_ts AS start_date
    FROM customer_sightings
    WHERE is_latest
), fresh AS (
    SELECT customer_id, full_name, nullif(email, ''), nullif(city, ''), nullif(state, ''),
           nullif(country, '')
    FROM buying_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY email NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST
    ) = 1
), versions AS (
    SELECT *, false AS is_fresh FROM landed
    UNION ALL
    SELECT *, TIMESTAMP '2015-01-01', true
    FROM (SELECT * FROM fresh EXCEPT SELECT * EXCLUDE (start_date) FROM landed)
    WHERE customer_id NOT IN (SELECT customer_pk FROM landed WHERE start_date > '2015-01-01')
)
SELECT * EXCLUDE (is_fresh), lead(start_date) OVER in_time AS end_date,
       lead(start_date) OVER in_time IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY customer_pk ORDER BY start_date, is_fresh)
