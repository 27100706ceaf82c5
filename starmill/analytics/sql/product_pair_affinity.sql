WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS with_product
    FROM (SELECT DISTINCT sales_order_id, product_id FROM recent_lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       count(*) / a.with_product AS confidence,
       confidence / (b.with_product / (SELECT count(DISTINCT sales_order_id) FROM contents)) AS lift
FROM contents a
JOIN contents b ON b.sales_order_id = a.sales_order_id AND b.product_id > a.product_id
GROUP BY a.product_id, b.product_id, a.with_product, b.with_product
HAVING count(*) >= 5
