WITH raw AS (
    FROM (SELECT DISTINCT row_id, run_ts, COLUMNS(* EXCLUDE (row_id, run_ts))::VARCHAR
          FROM landed_headers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, run_ts))))
), staged AS (
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, run_ts))::VARCHAR FROM typed_headers)
    UNPIVOT INCLUDE NULLS (typed FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT run_ts, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL OR is_missing) AS missing_cells,
       count(*) FILTER (typed IS NULL AND NOT is_missing) AS unreadable_cells
FROM raw
JOIN staged USING (row_id, column_name)
LEFT JOIN cell_values USING (cell)
GROUP BY ALL
