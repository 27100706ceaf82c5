-- Every landed record, repeats included, with its unquoted fields.
SELECT *,
       list_transform(
           regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1),
           lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '\N')
       ) AS fields
FROM landed_records
