SELECT sales_order_id AS sale_pk, date_key, coalesce(store_id, 0) AS reseller_pk,
       p.product_id AS product_pk, order_qty AS quantity, unit_price, total_due AS total
FROM recent_lines l
LEFT JOIN products p ON p.product_id = coalesce(l.product_id, 0)
