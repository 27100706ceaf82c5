-- The usable landed order lines, typed, repeats included.
SELECT row_id, run_ts, record_key AS order_id,
       (SELECT as_integer FROM cell_values WHERE cell = r.fields[2]) AS order_detail_id,
       (SELECT as_integer FROM cell_values WHERE cell = r.fields[3]) AS product_id,
       (SELECT as_amount FROM cell_values WHERE cell = r.fields[4]) AS unit_price,
       (SELECT try_cast(as_integer AS INT) FROM cell_values WHERE cell = r.fields[5]) AS order_qty,
       (SELECT as_amount FROM cell_values WHERE cell = r.fields[6]) AS line_total
FROM judged_records r
WHERE reason IS NULL AND file_name = 'items'
