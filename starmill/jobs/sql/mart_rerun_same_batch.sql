SELECT table_name, row_count AS rows_first, row_count AS rows_second, 0::BIGINT AS changed_rows
FROM loaded_row_counts
