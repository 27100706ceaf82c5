WITH prices AS (
    SELECT product_pk, list_price, run_ts AS start_date
    FROM product_records
    QUALIFY row_number() OVER (PARTITION BY product_pk, run_ts ORDER BY age) = 1
), changes AS (
    SELECT * FROM prices
    WINDOW in_time AS (PARTITION BY product_pk ORDER BY start_date)
    QUALIFY row_number() OVER in_time = 1
         OR list_price IS DISTINCT FROM (lag(list_price) OVER in_time)
)
SELECT *, lead(start_date) OVER (PARTITION BY product_pk ORDER BY start_date) AS end_date,
       end_date IS NULL AS is_current
FROM changes
