SELECT sales_order_detail_id, if(modified_date < TIMESTAMP '2013-01-01', 1, 2) AS batch,
       row_number() OVER (
           ORDER BY batch, order_date NULLS LAST, sales_order_id, sales_order_detail_id
       ) AS sale_sk
FROM order_details
LEFT JOIN order_headers USING (sales_order_id)
