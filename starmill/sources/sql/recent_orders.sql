-- The orders that jobs cover by default.
SELECT * FROM all_orders WHERE order_date >= TIMESTAMP '2010-01-01'
