SELECT product_pk, product_name, product_category, NULL::VARCHAR AS product_subcategory, list_price
FROM product_records
WHERE age = 1
