-- Each landed order's newest header, normalised.
SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM typed_headers
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_ts DESC, row_id) = 1
