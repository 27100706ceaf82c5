-- The salespersons who handled a recent order.
SELECT *
FROM persons
WHERE is_sales_person AND person_id IN (SELECT sales_person_id FROM recent_orders)
