-- The stores and territories behind the recent orders.
SELECT DISTINCT o.store_id, s.store_name, t.code_name AS territory
FROM recent_orders o
LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN code_lists t ON t.code_id = o.territory_id
