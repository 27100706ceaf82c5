SELECT row_id, online_order, coalesce(left(online_order::VARCHAR, 1), '\N') AS online_text
FROM typed_headers
