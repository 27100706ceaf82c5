SELECT sales_order_id AS order_id, sales_order_detail_id AS order_detail_id, product_id,
       unit_price, order_qty, line_total
FROM recent_lines
