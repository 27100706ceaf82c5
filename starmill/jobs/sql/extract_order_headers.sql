SELECT sales_order_id AS order_id, date_trunc('second', order_date) AS order_date,
       online_order_flag AS online_order, customer_id, store_id, sales_person_id,
       bill_to_address_id AS billtoaddressid, ship_to_address_id AS shiptoaddressid,
       sub_total AS subtotal, tax_amt AS taxamt, freight, total_due AS totaldue,
       date_trunc('second', modified_date) AS created_at
FROM recent_orders
