SELECT DISTINCT row_id, file_name, csv_text, reason FROM judged_records WHERE reason IS NOT NULL
