WITH earlier AS (
    SELECT *
    FROM product_records
    WHERE run_ts < TIMESTAMP '2012-01-01'
    QUALIFY age = min(age) OVER (PARTITION BY product_pk)
)
SELECT n.product_pk, if(o.product_pk IS NULL, 'inserted', 'updated') AS change,
       o.product_name AS old_name, n.product_name AS new_name,
       o.product_category AS old_category, n.product_category AS new_category,
       o.list_price AS old_price, n.list_price AS new_price
FROM product_records n
LEFT JOIN earlier o ON o.product_pk = n.product_pk
WHERE n.age = 1
  AND (o.product_pk IS NULL
       OR o.product_name IS DISTINCT FROM n.product_name
       OR o.product_category IS DISTINCT FROM n.product_category
       OR o.list_price IS DISTINCT FROM n.list_price)
