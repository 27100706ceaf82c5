-- The size of each table after a default load.
SELECT 'stg_sales_orders' AS table_name, count(*) AS row_count FROM recent_orders
UNION ALL SELECT 'stg_sales_order_items', count(*) FROM recent_lines
UNION ALL SELECT 'dim_date', count(DISTINCT order_day) FROM recent_orders
UNION ALL SELECT 'dim_customer', count(DISTINCT account_id) FROM recent_orders
UNION ALL SELECT 'dim_reseller', count(DISTINCT store_id) FROM recent_orders
UNION ALL SELECT 'dim_product', count(*) FROM sold_products
UNION ALL SELECT 'dim_salesperson', count(*) FROM active_salespersons
UNION ALL SELECT 'fact_internet_sales', count(*) FROM channel_lines WHERE channel = 'internet'
UNION ALL SELECT 'fact_reseller_sales', count(*) FROM channel_lines WHERE channel = 'reseller'
