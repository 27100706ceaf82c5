WITH monthly AS (
    SELECT product_id, date_trunc('month', order_day)::DATE AS month,
           coalesce(sum(amount), 0) AS revenue
    FROM recent_lines
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       sum(this.revenue) OVER (PARTITION BY this.product_id, year(this.month) ORDER BY this.month)
           AS year_to_date,
       earlier.revenue AS prior_year,
       (this.revenue - earlier.revenue)::DOUBLE / nullif(earlier.revenue, 0)::DOUBLE AS growth
FROM monthly this
LEFT JOIN monthly earlier
       ON earlier.product_id = this.product_id AND earlier.month + INTERVAL 1 YEAR = this.month
