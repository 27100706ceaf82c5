WITH judged AS (
    SELECT *,
           CASE WHEN run_ts < (SELECT max(run_ts) FROM landed_customers) THEN 'absent'
                WHEN tracked_before IS NULL THEN 'new'
                WHEN tracked = tracked_before THEN 'same'
                ELSE 'changed' END AS status,
           list_filter(['customer_name', 'email', 'city', 'state', 'country'],
                       lambda attribute, i: tracked[i] <> tracked_before[i]) AS differing
    FROM customer_sightings
    WHERE is_latest
)
SELECT customer_pk, status,
       if(status = 'changed', array_to_string(differing, ','), '') AS changed_columns
FROM judged
