SELECT channel, sales_order_id AS sale_pk, date_key, count(*) AS line_count,
       coalesce(sum(order_qty), 0)::BIGINT AS quantity, coalesce(sum(amount), 0) AS line_amount,
       sub_total AS subtotal, tax_amt AS tax, freight, total_due AS total
FROM channel_lines
GROUP BY ALL
