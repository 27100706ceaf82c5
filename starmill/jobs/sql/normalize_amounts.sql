SELECT row_id, subtotal, taxamt, freight, totaldue FROM typed_headers
