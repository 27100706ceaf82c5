SELECT row_id, run_ts, customer_id,
       nullif(first_name, '\N') AS first_name, nullif(last_name, '\N') AS last_name,
       nullif(email, '\N') AS email, nullif(city, '\N') AS city,
       nullif(state, '\N') AS state, nullif(country, '\N') AS country
FROM landed_customers
