WITH marked AS (
    SELECT *, coalesce(online_order_flag, false) AS online, store_id IS NOT NULL AS resold
    FROM recent_lines
)
SELECT date_trunc('month', order_day)::DATE AS month, count(*) AS source_lines,
       count(*) FILTER (online) AS internet_rows, count(*) FILTER (resold) AS reseller_rows,
       count(*) FILTER (online AND resold) AS both_lines,
       count(*) FILTER (NOT online AND NOT resold) AS neither_lines,
       coalesce(sum(amount) FILTER (online AND resold), 0) AS doubled_amount,
       coalesce(sum(amount) FILTER (NOT online AND NOT resold), 0) AS lost_amount
FROM marked
GROUP BY ALL
