WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), windows AS (
    SELECT item_id, array_to_string(words[start:start + 9], ' ') AS phrase,
        least(len(words), 10) AS size
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(start)
    WHERE doc_id IS NULL AND len(words) > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts WHERE doc_id IS NOT NULL
), following AS (
    SELECT doc_id, place, list(word) OVER ahead AS words
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), phrases AS (
    SELECT doc_id, place, array_to_string(words[1:size], ' ') AS phrase
    FROM following, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
