-- Every landed record with its key, and the reason why it isn't usable, if there is one.
SELECT r.*, first_cell.as_integer AS record_key,
       CASE WHEN file_name NOT IN ('items', 'products', 'resellers', 'salespersons')
            THEN 'unknown_file'
            WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN NOT regexp_full_match(csv_text || ',', '(?:(?:"(?:[^"]|"")*"|[^,"\r\n]*),)+')
            THEN 'quoting'
            WHEN len(fields) <> CASE file_name WHEN 'items' THEN 6 WHEN 'products' THEN 4 ELSE 3 END
            THEN 'field_count'
            WHEN coalesce(first_cell.as_integer, 0) = 0 THEN 'key'
       END AS reason
FROM split_records r
LEFT JOIN cell_values first_cell ON first_cell.cell = r.fields[1]
