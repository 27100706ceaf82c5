SELECT record_key AS reseller_pk, fields[2] AS reseller_name, fields[3] AS country
FROM newest_records
WHERE file_name = 'resellers'
