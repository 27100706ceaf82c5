WITH summed AS (
    SELECT h.*, count(sales_order_detail_id) AS line_count, coalesce(sum(line_total), 0) AS line_sum
    FROM order_headers h
    LEFT JOIN order_details d ON d.sales_order_id = h.sales_order_id
    GROUP BY ALL
), gaps AS (
    SELECT *, sub_total - line_sum AS subtotal_gap,
           total_due::DECIMAL(38, 4) - sub_total - tax_amt - freight AS total_gap
    FROM summed
)
SELECT sales_order_id,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN subtotal_gap IS NULL OR total_gap IS NULL THEN 'null_amount'
            WHEN abs(subtotal_gap) > 0.01 THEN 'subtotal'
            WHEN abs(total_gap) > 0.01 THEN 'total' END AS problem,
       line_count, line_sum, subtotal_gap, total_gap
FROM gaps
WHERE problem IS NOT NULL
