WITH cells AS (
    SELECT DISTINCT t.row_id, t.order_id, t.store_id, raw.sales_person_id,
           left(t.online_order::VARCHAR, 1) AS online_order,
           strftime(t.order_date, '%Y-%m-%d %H:%M:%S') AS order_date,
           regexp_replace(t.totaldue::VARCHAR, '0{1,3}$', '') AS totaldue,
           left(online_order_flag::VARCHAR, 1) AS online_order_flag,
           strftime(modified_date, '%Y-%m-%d %H:%M:%S') AS modified_date,
           regexp_replace(total_due::VARCHAR, '0{1,3}$', '') AS total_due
    FROM typed_headers t
    JOIN landed_headers raw USING (row_id)
    LEFT JOIN order_headers ON sales_order_id = t.order_id
    WHERE t.run_ts >= TIMESTAMP '2010-01-01'
)
SELECT coalesce(COLUMNS(*)::VARCHAR, '\N') FROM cells
