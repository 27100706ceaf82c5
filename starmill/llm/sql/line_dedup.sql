WITH lines AS (
    SELECT doc_id, source, line, place,
        trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
    WHERE text != ''
), hosts AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), boilerplate AS (
    SELECT source, trimmed, true AS dropped
    FROM lines JOIN hosts USING (source)
    WHERE trimmed != ''
    GROUP BY source, trimmed, total
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / total > 0.02
), cut AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL) AS kept,
        count(*) AS n_lines, count(dropped) AS n_dropped
    FROM lines LEFT JOIN boilerplate USING (source, trimmed)
    GROUP BY doc_id
)
SELECT doc_id, source, CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN cut USING (doc_id)
