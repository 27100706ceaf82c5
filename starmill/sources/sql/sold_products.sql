-- The listed products on recent orders.
SELECT * FROM product_catalog WHERE product_id IN (SELECT product_id FROM recent_lines)
