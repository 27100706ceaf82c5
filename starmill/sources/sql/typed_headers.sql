-- Every distinct landed header, normalised.
SELECT row_id, run_ts, order_id,
       (SELECT as_time FROM cell_values WHERE cell = h.order_date) AS order_date,
       (SELECT as_flag FROM cell_values WHERE cell = h.online_order) AS online_order,
       customer_id,
       (SELECT as_integer FROM cell_values WHERE cell = h.store_id) AS store_id,
       (SELECT as_integer FROM cell_values WHERE cell = h.sales_person_id) AS sales_person_id,
       (SELECT as_integer FROM cell_values WHERE cell = h.billtoaddressid) AS billtoaddressid,
       (SELECT as_integer FROM cell_values WHERE cell = h.shiptoaddressid) AS shiptoaddressid,
       (SELECT as_amount FROM cell_values WHERE cell = h.subtotal) AS subtotal,
       (SELECT as_amount FROM cell_values WHERE cell = h.taxamt) AS taxamt,
       (SELECT as_amount FROM cell_values WHERE cell = h.freight) AS freight,
       (SELECT as_amount FROM cell_values WHERE cell = h.totaldue) AS totaldue,
       (SELECT as_time FROM cell_values WHERE cell = h.created_at) AS created_at
FROM (SELECT DISTINCT * FROM landed_headers) h
