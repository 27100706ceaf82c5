WITH quarterly AS (
    SELECT p.person_id AS salesperson_pk, date_trunc('quarter', order_day)::DATE AS quarter,
           if(is_employee, full_name, '') AS salesperson_name, count(*) AS orders,
           count(DISTINCT customer_id) AS customers, coalesce(sum(sub_total), 0) AS sales
    FROM recent_orders
    JOIN named_persons p ON p.person_id = sales_person_id AND is_sales_person
    GROUP BY ALL
)
SELECT this.*, earlier.sales AS previous_sales
FROM quarterly this
LEFT JOIN quarterly earlier
       ON earlier.salesperson_pk = this.salesperson_pk
      AND earlier.quarter + INTERVAL 3 MONTH = this.quarter
