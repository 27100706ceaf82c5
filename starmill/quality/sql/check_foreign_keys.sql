WITH children (child_column, value, is_listed) AS (
    SELECT 'order_details.sales_order_id', sales_order_id,
           sales_order_id IN (SELECT sales_order_id FROM order_headers) FROM order_details
    UNION ALL
    SELECT 'order_details.product_id', product_id,
           product_id IN (SELECT product_id FROM products) FROM order_details
    UNION ALL
    SELECT 'order_headers.customer_id', customer_id,
           customer_id IN (SELECT customer_id FROM customer_accounts) FROM order_headers
    UNION ALL
    SELECT 'order_headers.sales_person_id', sales_person_id,
           sales_person_id IN (SELECT person_id FROM persons WHERE is_sales_person)
    FROM order_headers
    UNION ALL
    SELECT 'customer_accounts.person_id', person_id,
           person_id IN (SELECT person_id FROM persons) FROM customer_accounts
    UNION ALL
    SELECT 'customer_accounts.store_id', store_id,
           store_id IN (SELECT store_id FROM stores) FROM customer_accounts
    UNION ALL
    SELECT 'customer_accounts.territory_id', territory_id,
           territory_id IN (SELECT code_id FROM code_lists) FROM customer_accounts
    UNION ALL
    SELECT 'products.subcategory_id', subcategory_id,
           subcategory_id IN (SELECT code_id FROM code_lists) FROM products
), checked AS (
    SELECT unnest(['order_details.sales_order_id', 'order_details.product_id',
                   'order_headers.customer_id', 'order_headers.sales_person_id',
                   'customer_accounts.person_id', 'customer_accounts.store_id',
                   'customer_accounts.territory_id', 'products.subcategory_id']) AS child_column
)
SELECT checked.child_column, count(children.child_column) AS row_count,
       row_count - count(value) AS null_rows, count(value) FILTER (NOT is_listed) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT is_listed) AS orphan_keys
FROM checked
LEFT JOIN children ON children.child_column = checked.child_column
GROUP BY checked.child_column
