SELECT customer_id, count(*) FILTER (order_day < DATE '2013-07-01') AS prior_orders,
       bool_or(order_day BETWEEN DATE '2013-07-01' AND DATE '2013-12-31') AS ordered_again
FROM recent_orders
WHERE online_order_flag AND customer_id IS NOT NULL
GROUP BY customer_id
HAVING prior_orders > 0
