WITH movements AS (
    SELECT channel, sales_order_id, date_key, order_qty, unit_price, sub_total, tax_amt, freight,
           total_due, if(channel = 'internet', account_id, store_id) AS buyer, -1 AS step
    FROM channel_lines
    WHERE sales_order_id IN (SELECT order_id FROM newest_headers)
    UNION ALL
    SELECT channel, order_id, strftime(order_date, '%Y%m%d')::INT, order_qty, unit_price, subtotal,
           taxamt, freight, totaldue, if(channel = 'internet', a.customer_id, o.store_id), 1
    FROM landed_channel_orders o
    LEFT JOIN customer_accounts a ON a.customer_id = o.customer_id
    JOIN order_details ON sales_order_id = order_id
), changes AS (
    SELECT * EXCLUDE (step), sum(step)::BIGINT AS delta FROM movements GROUP BY ALL
)
SELECT channel, date_key,
       sum(greatest(delta, 0))::BIGINT AS added_rows,
       sum(greatest(-delta, 0))::BIGINT AS removed_rows,
       coalesce(sum(delta * order_qty), 0)::BIGINT AS quantity_change,
       coalesce(sum(delta * order_qty * unit_price::DECIMAL(38, 4)), 0) AS revenue_change
FROM changes
WHERE delta <> 0
GROUP BY ALL
