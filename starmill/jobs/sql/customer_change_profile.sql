WITH neighbours AS (
    SELECT *, lead(tracked) OVER (PARTITION BY customer_pk ORDER BY run_ts) AS tracked_after
    FROM customer_sightings
), transitions AS (
    SELECT run_ts, unnest(['customer_name', 'email', 'city', 'state', 'country']) AS attribute,
           unnest(tracked_before) AS earlier, unnest(tracked) AS seen,
           unnest(tracked_after) AS later
    FROM neighbours
), changes AS (
    SELECT *, [translate(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               FOR text IN [earlier, seen]] AS plain
    FROM transitions
    WHERE earlier <> seen
)
SELECT run_ts, attribute, count(*) AS changes,
       count(*) FILTER (earlier = '') AS filled,
       count(*) FILTER (seen = '') AS cleared,
       count(*) FILTER (plain[1] = plain[2]) AS cosmetic,
       count(*) FILTER (later = earlier) AS reverted
FROM changes
GROUP BY ALL
