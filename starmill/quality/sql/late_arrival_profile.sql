WITH judged AS (
    SELECT *, modified_date > order_date + to_days(lookback_days) AS is_late
    FROM recent_orders, unnest([0, 1, 7, 30, 90, 180, 365]) periods(lookback_days)
)
SELECT year(order_date)::INT AS year, lookback_days, count(*) AS orders,
       count(*) FILTER (is_late) AS late_orders, late_orders / count(*) AS late_share,
       coalesce(sum(total_due) FILTER (is_late), 0) AS late_total
FROM judged
GROUP BY 1, 2
