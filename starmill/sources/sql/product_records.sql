-- The usable landed products, typed; age 1 is each product's newest record.
SELECT run_ts, record_key AS product_pk, fields[2] AS product_name, fields[3] AS product_category,
       (SELECT as_amount FROM cell_values WHERE cell = r.fields[4]) AS list_price,
       row_number() OVER (PARTITION BY record_key ORDER BY run_ts DESC, row_id) AS age
FROM judged_records r
WHERE reason IS NULL AND file_name = 'products'
