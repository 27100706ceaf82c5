SELECT channel, sales_order_id AS sale_pk, order_day AS date_actual, p.product_id AS product_pk,
       p.product_name, p.category AS product_category,
       if(channel = 'internet', l.account_id, l.store_id) AS buyer_pk,
       CASE WHEN channel = 'reseller' THEN s.store_name
            WHEN l.account_id IS NOT NULL THEN coalesce(n.full_name, '') END AS buyer_name,
       order_qty AS quantity, unit_price, total_due AS total
FROM channel_lines l
LEFT JOIN product_catalog p ON p.product_id = l.product_id
LEFT JOIN named_persons n ON n.person_id = l.person_id
LEFT JOIN stores s ON s.store_id = l.store_id
