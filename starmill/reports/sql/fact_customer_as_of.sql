SELECT sales_order_id AS sale_pk, start_date, city, country, is_current
FROM recent_orders
ASOF LEFT JOIN customer_versions ON customer_id = customer_pk AND order_date >= start_date
WHERE online_order_flag
