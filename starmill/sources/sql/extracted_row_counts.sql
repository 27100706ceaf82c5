-- The size of each extract of a default load.
SELECT 'headers' AS extract_name, count(*) AS row_count FROM recent_orders
UNION ALL SELECT 'items', count(*) FROM recent_lines
UNION ALL SELECT 'customers', count(*) FROM buying_customers
UNION ALL SELECT 'products', count(*) FROM sold_products
UNION ALL SELECT 'resellers', count(*) FROM buying_stores
UNION ALL SELECT 'salespersons', count(*) FROM active_salespersons
