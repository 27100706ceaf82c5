SELECT channel, product_id, sum(order_qty)::BIGINT AS quantity,
       sum(amount)::DOUBLE / sum(order_qty)::DOUBLE AS mean_price,
       quantile_disc(unit_price, 0.5) AS median_price,
       mean_price / nullif(list_price, 0)::DOUBLE AS list_ratio
FROM channel_lines
JOIN products USING (product_id)
WHERE order_qty > 0 AND unit_price IS NOT NULL
GROUP BY channel, product_id, list_price
