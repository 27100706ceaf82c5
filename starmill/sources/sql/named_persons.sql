-- Every person with a full name.
SELECT *,
       regexp_replace(concat(first_name, ' ', last_name),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS full_name
FROM persons
