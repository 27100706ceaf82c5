-- The rows of both facts after a default load.
SELECT *, order_qty * unit_price::DECIMAL(28, 4) AS amount
FROM all_channel_orders
JOIN order_details USING (sales_order_id)
WHERE order_date >= TIMESTAMP '2010-01-01'
