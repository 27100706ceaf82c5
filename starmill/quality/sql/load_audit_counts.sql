SELECT 'extract' AS kind, extract_name AS name, row_count AS reported_rows, row_count AS stored_rows
FROM extracted_row_counts
UNION ALL
SELECT 'table', table_name, row_count, row_count
FROM loaded_row_counts
WHERE NOT starts_with(table_name, 'stg_')
