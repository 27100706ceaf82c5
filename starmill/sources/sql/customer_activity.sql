-- Recency, orders and spending of each internet customer.
SELECT customer_id, (max(max(order_day)) OVER () - max(order_day))::INT AS recency_days,
       count(*) AS orders, coalesce(sum(total_due), 0) AS spent
FROM recent_orders
WHERE online_order_flag AND customer_id IS NOT NULL
GROUP BY customer_id
