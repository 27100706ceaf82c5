SELECT row_id, order_date, created_at FROM typed_headers
