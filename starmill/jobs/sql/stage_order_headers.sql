SELECT * FROM typed_headers
