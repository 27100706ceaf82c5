SELECT DISTINCT * FROM item_records
