WITH placed AS (
    SELECT *, date_trunc('month', min(order_day) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM recent_orders
    WHERE online_order_flag AND customer_id IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort
)
SELECT cohort, date_diff('month', cohort, order_day)::INT AS months_since,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / max(cohort_size) AS retention,
       coalesce(sum(total_due), 0) AS spent
FROM placed
JOIN sizes USING (cohort)
GROUP BY ALL
