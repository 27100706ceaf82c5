SELECT record_key AS salesperson_pk,
       regexp_replace(concat(fields[2], ' ', fields[3]),
                      '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS salesperson_name
FROM newest_records
WHERE file_name = 'salespersons'
