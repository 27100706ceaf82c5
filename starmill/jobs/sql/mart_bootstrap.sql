SELECT table_name, column_count,
       if(table_name = 'dim_date', (SELECT count(DISTINCT order_day) FROM all_orders), 0)
           AS row_count
FROM (VALUES ('control_loads', 6), ('dim_date', 7), ('dim_customer', 10), ('dim_product', 6),
             ('dim_reseller', 4), ('dim_salesperson', 2), ('fact_internet_sales', 12),
             ('fact_reseller_sales', 12), ('stg_sales_orders', 13), ('stg_sales_order_items', 6)
     ) declared (table_name, column_count)
