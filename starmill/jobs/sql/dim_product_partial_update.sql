SELECT r.product_pk, r.product_name, r.product_category, c.subcategory AS product_subcategory,
       r.list_price,
       CASE WHEN c.product_id IS NULL THEN 'inserted'
            WHEN c.product_name IS DISTINCT FROM r.product_name
              OR c.category IS DISTINCT FROM r.product_category
              OR c.list_price IS DISTINCT FROM r.list_price THEN 'updated'
            ELSE 'kept' END AS action
FROM product_records r
LEFT JOIN product_catalog c ON c.product_id = r.product_pk
WHERE r.age = 1
UNION ALL
SELECT product_id, product_name, category, subcategory, list_price, 'kept'
FROM product_catalog
WHERE product_id NOT IN (SELECT product_pk FROM product_records)
