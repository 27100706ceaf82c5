SELECT * FROM customer_activity
