WITH later AS (
    SELECT 2 AS run, relation[7:] AS kind, *, CASE relation
        WHEN 'later_person_emails' THEN email_address_id
        WHEN 'later_products' THEN product_id
        WHEN 'later_stores' THEN store_id
        ELSE person_id END AS id,
        if(relation = 'later_person_addresses', address_id, 0) AS second_id
    FROM later_relations
    WHERE starts_with(relation, 'later_') AND id IS NOT NULL AND second_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY relation, id, second_id ORDER BY row_id) = 1
), r AS (
    FROM later
    UNION ALL BY NAME SELECT 1 AS run, 'persons' AS kind, * FROM persons
    UNION ALL BY NAME SELECT 1 AS run, 'person_emails' AS kind, * FROM person_emails
    UNION ALL BY NAME SELECT 1 AS run, 'person_addresses' AS kind, * FROM person_addresses
    UNION ALL BY NAME SELECT 1 AS run, 'products' AS kind, * FROM products
    UNION ALL BY NAME SELECT 1 AS run, 'stores' AS kind, * FROM stores
), early AS (
    SELECT * FROM recent_orders WHERE modified_date < TIMESTAMP '2013-01-01'
), taken AS (
    SELECT 1 AS run, TIMESTAMP '2013-01-01' AS load_ts, * FROM early
    UNION ALL
    SELECT 2, TIMESTAMP '2015-01-01', * FROM all_orders
    WHERE order_date >= (SELECT coalesce(date_trunc('second', max(order_date)), '2000-01-01') FROM early)
), sightings AS (
    SELECT o.run, load_ts, account_id,
           {'name': regexp_replace(concat(p.first_name, ' ', p.last_name),
                                   '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            'email': nullif(e.email_address, ''), 'city': nullif(a.city, ''),
            'state': nullif(s.code_name, ''), 'country': nullif(c.code_name, '')} AS seen
    FROM (SELECT DISTINCT run, load_ts, account_id, person_id FROM taken) o
    LEFT JOIN r p ON p.kind = 'persons' AND p.run = o.run AND p.person_id = o.person_id
    LEFT JOIN r e ON e.kind = 'person_emails' AND e.run = o.run AND e.person_id = p.person_id
    LEFT JOIN r a ON a.kind = 'person_addresses' AND a.run = o.run AND a.person_id = p.person_id
    LEFT JOIN code_lists s ON s.code_id = a.state_id
    LEFT JOIN code_lists c ON c.code_id = s.parent_id
    QUALIFY row_number() OVER (
        PARTITION BY o.run, account_id ORDER BY e.email_address, a.city, s.code_name, c.code_name
    ) = 1
), versions AS (
    SELECT 'internet' AS channel, run, account_id, seen,
           min(load_ts) OVER (PARTITION BY account_id, seen) AS start_date,
           if(lead(seen) OVER in_time IS DISTINCT FROM seen, lead(load_ts) OVER in_time, NULL) AS end_date
    FROM sightings
    WINDOW in_time AS (PARTITION BY account_id ORDER BY run)
), members AS (
    SELECT p.product_id, p.product_name, c.code_name AS category,
           min(p.run) OVER (PARTITION BY p.product_id) AS known_from
    FROM r p
    SEMI JOIN (FROM taken JOIN order_details USING (sales_order_id)) USING (run, product_id)
    LEFT JOIN code_lists s ON s.code_id = p.subcategory_id
    LEFT JOIN code_lists c ON c.code_id = s.parent_id
    WHERE p.kind = 'products'
    QUALIFY p.run = max(p.run) OVER (PARTITION BY p.product_id)
), resellers AS (
    SELECT 'reseller' AS channel, o.store_id, s.store_name
    FROM (SELECT store_id, max(run) AS run FROM taken GROUP BY store_id) o
    LEFT JOIN r s ON s.kind = 'stores' AND s.run = o.run AND s.store_id = o.store_id
), sales AS (
    SELECT * FROM all_channel_orders
    JOIN (SELECT sales_order_id, max(run) AS run, max(load_ts) AS load_ts FROM taken GROUP BY 1)
    USING (sales_order_id)
)
SELECT o.channel, o.sales_order_id AS sale_pk, order_day AS date_actual, p.product_id AS product_pk,
       product_name, category AS product_category, coalesce(v.account_id, s.store_id) AS buyer_pk,
       coalesce(seen.name, store_name) AS buyer_name, order_qty AS quantity, unit_price,
       total_due AS total, seen.email AS email, seen.city AS city, seen.state AS state,
       seen.country AS country, start_date, end_date, load_ts
FROM sales o
JOIN order_details d USING (sales_order_id)
LEFT JOIN members p ON p.product_id = d.product_id AND known_from <= o.run
LEFT JOIN versions v ON v.channel = o.channel AND v.run = o.run AND v.account_id = o.account_id
LEFT JOIN resellers s ON s.channel = o.channel AND s.store_id = o.store_id
