-- The accounts with a recent order, with every pairing of their e-mails and places.
SELECT DISTINCT a.customer_id, p.first_name, p.last_name, e.email_address AS email, d.city,
       s.code_name AS state, c.code_name AS country, coalesce(p.full_name, '') AS full_name
FROM customer_accounts a
LEFT JOIN named_persons p ON p.person_id = a.person_id
LEFT JOIN person_emails e ON e.person_id = p.person_id
LEFT JOIN person_addresses d ON d.person_id = p.person_id
LEFT JOIN code_lists s ON s.code_id = d.state_id
LEFT JOIN code_lists c ON c.code_id = s.parent_id
WHERE a.customer_id IN (SELECT customer_id FROM recent_orders)
