WITH RECURSIVE contents AS (
    SELECT DISTINCT sales_order_id, product_id
    FROM recent_lines
    WHERE online_order_flag AND product_id IS NOT NULL
), occurrences AS (
    SELECT sales_order_id, [product_id] AS ids FROM contents
    UNION ALL
    SELECT sales_order_id, list_append(ids, product_id)
    FROM occurrences
    JOIN contents USING (sales_order_id)
    WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 5
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
FROM occurrences
WHERE len(ids) > 1
GROUP BY ids
