WITH RECURSIVE emails AS (
    SELECT DISTINCT person_id,
           translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM person_emails
    JOIN persons USING (person_id)
    WHERE contains(email_address, '@')
), contacts AS (
    SELECT * FROM emails QUALIFY count(*) OVER (PARTITION BY contact) <= 20
    UNION
    SELECT person_id, address_id::VARCHAR FROM person_addresses JOIN persons USING (person_id)
), links AS (
    SELECT DISTINCT a.person_id, b.person_id AS other FROM contacts a JOIN contacts b USING (contact)
), reached (person_id, origin) AS (
    SELECT person_id, person_id FROM persons
    UNION
    SELECT other, origin FROM reached JOIN links USING (person_id) WHERE origin < other
), households AS (
    SELECT person_id, min(origin) AS household FROM reached GROUP BY person_id
)
SELECT customer_id, min(customer_id) OVER together AS cluster_id,
       count(*) OVER together AS cluster_size
FROM customer_accounts
LEFT JOIN households USING (person_id)
WINDOW together AS (PARTITION BY household, if(household IS NULL, customer_id, NULL))
