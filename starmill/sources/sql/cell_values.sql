-- Every distinct landed cell, read as an integer, an amount, a flag and a time.
WITH cells AS (
    SELECT unnest([order_date, online_order, store_id, sales_person_id, billtoaddressid,
                   shiptoaddressid, subtotal, taxamt, freight, totaldue, created_at]) AS cell
    FROM landed_headers
    UNION
    SELECT unnest(fields) FROM split_records
), stripped AS (
    SELECT cell, regexp_replace(cell, '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS body FROM cells
), parts AS (
    SELECT *,
           regexp_extract(body, '^([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?$',
                          ['sign', 'whole', 'fraction', 'exponent']) AS n,
           regexp_extract(body, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})'
                                || '(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:\.\d+)?)?'
                                || '(?:Z|[+-]\d\d:\d\d)?)?$', ['day', 'clock', 'seconds']) AS t
    FROM stripped
), shifted AS (
    SELECT *, ltrim(n.whole || n.fraction, '0') AS digits, if(n.sign = '-', -1, 1) AS direction,
           length(digits) - length(n.fraction) + coalesce(try_cast(n.exponent AS DOUBLE), 0)
               AS whole_digits
    FROM parts
), readings AS (
    SELECT *,
           CASE WHEN n.whole || n.fraction = '' THEN NULL
                WHEN digits = '' OR whole_digits <= -5 THEN 0
                WHEN whole_digits <= 19 THEN rpad(digits, whole_digits::INT + 5, '0')::HUGEINT
           END AS five_places,
           CASE WHEN t.day <> ''
                THEN try_strptime(t.day || ' ' || if(t.clock = '', '00:00', t.clock)
                                        || if(t.seconds = '', ':00', t.seconds),
                                  ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M:%S'])
                WHEN regexp_full_match(body, '\d{4}') THEN try_strptime(body, '%Y')
                WHEN regexp_full_match(body, '\d{5}(\.\d+)?')
                THEN TIMESTAMP '1899-12-30'
                     + to_seconds(floor(body::DECIMAL(30, 25) * 86400)::BIGINT)
           END AS moment
    FROM shifted
)
SELECT cell, body IN ('', '\N') AS is_missing,
       try_cast(direction * (five_places // 100000) AS BIGINT) AS as_integer,
       try_cast((direction * ((five_places + 5) // 10))::DECIMAL(30, 0) * 0.0001 AS DECIMAL(18, 4))
           AS as_amount,
       CASE WHEN lower(body) IN ('1', 't', 'true', 'yes', 'y') THEN true
            WHEN lower(body) IN ('0', 'f', 'false', 'no', 'n') THEN false END AS as_flag,
       CASE WHEN year(moment) BETWEEN 1678 AND 2261 THEN moment END AS as_time
FROM readings
