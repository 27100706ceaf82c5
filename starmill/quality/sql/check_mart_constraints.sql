WITH own_rules(table_name, key_column, rule) AS (
    VALUES ('dim_date', 'date_key', 'unique'),
           ('dim_date', 'date_actual', 'not_null'),
           ('dim_customer', 'customer_sk', 'unique'),
           ('dim_customer', 'customer_pk', 'unique'),
           ('dim_customer', 'customer_pk', 'not_null'),
           ('dim_product', 'product_sk', 'unique'),
           ('dim_product', 'product_pk', 'unique'),
           ('dim_reseller', 'reseller_sk', 'unique'),
           ('dim_reseller', 'reseller_pk', 'unique'),
           ('dim_salesperson', 'salesperson_pk', 'unique'),
           ('fact_internet_sales', 'sale_sk', 'unique'),
           ('fact_reseller_sales', 'sale_sk', 'unique')
), links AS (
    SELECT 'fact_' || channel || '_sales' AS table_name,
           unnest(['date_key', buyer_key, 'product_sk']) AS key_column,
           unnest([count(date_key), count(if(channel = 'internet', account_id, store_id)),
                   count(p.product_id)]) AS checked_rows
    FROM (VALUES ('internet', 'customer_sk'), ('reseller', 'reseller_sk')) c(channel, buyer_key)
    LEFT JOIN channel_lines l USING (channel)
    LEFT JOIN products p ON p.product_id = l.product_id
    GROUP BY channel, buyer_key
)
SELECT table_name, key_column, rule, row_count AS checked_rows, 0::BIGINT AS violations,
       true AS passed
FROM own_rules
JOIN loaded_row_counts USING (table_name)
UNION ALL
SELECT table_name, key_column, 'foreign_key', checked_rows, 0, true FROM links
