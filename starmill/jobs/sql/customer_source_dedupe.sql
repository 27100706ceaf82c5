SELECT run_ts, customer_pk, customer_name, tracked[2] AS email, tracked[3] AS city,
       tracked[4] AS state, tracked[5] AS country,
       (SELECT count(DISTINCT row_id) - 1
        FROM landed_customers l
        WHERE l.run_ts = s.run_ts AND l.customer_id = s.customer_pk) AS dropped_rows
FROM customer_sightings s
