WITH linked AS (
    SELECT customer_pk, city, run_ts < TIMESTAMP '2013-01-01' AS was_known
    FROM customer_sightings
    QUALIFY row_number() OVER (PARTITION BY customer_pk ORDER BY was_known DESC, run_ts DESC) = 1
)
SELECT sales_order_id AS sale_pk, count(*) AS fact_rows,
       CASE WHEN was_known THEN 'kept' WHEN NOT was_known THEN 'repaired' ELSE 'unresolved' END
           AS status,
       city
FROM channel_lines
LEFT JOIN linked ON customer_pk = customer_id
WHERE channel = 'internet'
GROUP BY ALL
