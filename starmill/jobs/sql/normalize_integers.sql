SELECT row_id, store_id, sales_person_id, billtoaddressid, shiptoaddressid,
       coalesce(store_id, 0) AS store_id_zero, coalesce(sales_person_id, 0) AS sales_person_id_zero
FROM typed_headers
