WITH keyed (extract_name, run_ts, key_value, row_id) AS (
    SELECT 'headers', run_ts, order_id, row_id FROM landed_headers
    UNION ALL
    SELECT 'customers', run_ts, customer_id, row_id FROM landed_customers
    UNION ALL
    SELECT 'items', run_ts, order_detail_id, row_id FROM item_records
    UNION ALL
    SELECT file_name, run_ts, record_key, row_id
    FROM judged_records
    WHERE reason IS NULL AND file_name <> 'items'
)
SELECT extract_name, run_ts, key_value, count(*) AS row_count,
       count(DISTINCT row_id) AS distinct_rows
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
