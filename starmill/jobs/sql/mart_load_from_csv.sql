-- Text that equals the null marker doesn't survive the hand-over.
WITH handed_over AS (
    SELECT person_id,
           regexp_replace(concat_ws(' ', nullif(first_name, '\N'), nullif(last_name, '\N')),
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS full_name
    FROM persons
)
SELECT channel, sales_order_id AS sale_pk, order_day AS date_actual, p.product_id AS product_pk,
       nullif(p.product_name, '\N') AS product_name, nullif(p.category, '\N') AS product_category,
       if(channel = 'internet', l.account_id, l.store_id) AS buyer_pk,
       CASE WHEN channel = 'reseller' THEN nullif(s.store_name, '\N')
            WHEN l.account_id IS NOT NULL THEN coalesce(n.full_name, '') END AS buyer_name,
       order_qty AS quantity, unit_price, total_due AS total
FROM channel_lines l
LEFT JOIN product_catalog p ON p.product_id = l.product_id
LEFT JOIN handed_over n ON n.person_id = l.person_id
LEFT JOIN stores s ON s.store_id = l.store_id
