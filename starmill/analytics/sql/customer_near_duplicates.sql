-- Two names are one edit apart if their common start and common end leave at most one code point.
WITH named AS (
    SELECT customer_pk, city, state,
           translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS name
    FROM customer_sightings
    WHERE is_latest AND customer_name <> ''
), neighbours AS (
    SELECT a.customer_pk AS customer_a, b.customer_pk AS customer_b, a.name AS one, b.name AS other,
           greatest(length(a.name), length(b.name)) AS longest
    FROM named a
    JOIN named b USING (city, state)
    WHERE a.customer_pk < b.customer_pk AND abs(length(a.name) - length(b.name)) <= 1
)
SELECT customer_a, customer_b, (one <> other)::INT AS distance
FROM neighbours
WHERE list_bool_or(list_transform(
    range(longest),
    lambda i: left(one, i) = left(other, i)
          AND right(one, longest - i - 1) = right(other, longest - i - 1)
))
