WITH cells AS (
    SELECT sales_order_id AS order_id, strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date,
           left(online_order_flag::VARCHAR, 1) AS online_order,
           customer_id, store_id, sales_person_id,
           regexp_replace(sub_total::VARCHAR, '0{1,3}$', '') AS subtotal,
           regexp_replace(tax_amt::VARCHAR, '0{1,3}$', '') AS taxamt,
           regexp_replace(freight::VARCHAR, '0{1,3}$', '') AS freight,
           regexp_replace(total_due::VARCHAR, '0{1,3}$', '') AS totaldue,
           strftime(modified_date, '%Y-%m-%d %H:%M:%S') AS created_at
    FROM recent_orders
)
SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM cells
