-- What each landed run said about each customer, and what the run before had said.
WITH firsts AS (
    SELECT run_ts, customer_id AS customer_pk,
           regexp_replace(concat(first_name, ' ', last_name),
                          '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS customer_name,
           nullif(email, '') AS email, nullif(city, '') AS city,
           nullif(state, '') AS state, nullif(country, '') AS country
    FROM landed_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, run_ts ORDER BY row_id) = 1
), compared AS (
    SELECT *, [customer_name, coalesce(email, ''), coalesce(city, ''), coalesce(state, ''),
               coalesce(country, '')] AS tracked
    FROM firsts
)
SELECT *, lag(tracked) OVER (PARTITION BY customer_pk ORDER BY run_ts) AS tracked_before,
       run_ts = max(run_ts) OVER (PARTITION BY customer_pk) AS is_latest
FROM compared
