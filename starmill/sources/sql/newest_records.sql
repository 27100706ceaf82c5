-- The newest usable record of each file and key.
SELECT *
FROM judged_records
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY file_name, record_key ORDER BY run_ts DESC, row_id) = 1
