WITH revenues AS (
    SELECT year(order_day)::INT AS year, coalesce(code_name, '(none)') AS territory, store_id,
           store_name, coalesce(sum(amount), 0) AS revenue
    FROM channel_lines
    LEFT JOIN stores USING (store_id)
    LEFT JOIN code_lists ON code_id = territory_id
    WHERE channel = 'reseller'
    GROUP BY ALL
)
SELECT *, rank() OVER (market ORDER BY revenue DESC) AS revenue_rank,
       revenue::DOUBLE / nullif(sum(revenue) OVER market, 0)::DOUBLE AS share
FROM revenues
WINDOW market AS (PARTITION BY year, territory)
