WITH newest_items AS (
    SELECT DISTINCT * FROM item_records QUALIFY run_ts = max(run_ts) OVER (PARTITION BY order_id)
), known_stores AS (
    SELECT record_key FROM newest_records WHERE file_name = 'resellers'
)
SELECT channel, order_id AS sale_pk, strftime(order_date, '%Y%m%d')::INT AS date_key,
       CASE WHEN channel = 'internet' AND customer_id IN (SELECT customer_id FROM landed_customers)
            THEN customer_id
            WHEN channel = 'reseller' AND store_id IN (SELECT record_key FROM known_stores)
            THEN store_id END AS buyer_pk,
       if(product_id IN (SELECT product_pk FROM product_records), product_id, NULL) AS product_pk,
       order_qty AS quantity, unit_price, totaldue AS total
FROM landed_channel_orders
JOIN newest_items USING (order_id)
