-- The lines of the orders that jobs cover by default.
SELECT *, order_qty * unit_price::DECIMAL(28, 4) AS amount
FROM recent_orders
JOIN order_details USING (sales_order_id)
