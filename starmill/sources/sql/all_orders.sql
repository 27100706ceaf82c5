-- Every order with its day and its customer's account.
SELECT h.*,
       h.order_date::DATE AS order_day,
       strftime(h.order_date, '%Y%m%d')::INT AS date_key,
       a.customer_id AS account_id, a.person_id, a.store_id, a.territory_id
FROM order_headers h
LEFT JOIN customer_accounts a ON a.customer_id = h.customer_id
