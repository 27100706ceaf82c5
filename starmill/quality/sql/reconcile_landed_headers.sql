WITH pairs AS (
    SELECT l.order_id, o.sales_order_id IS NOT NULL AS is_listed,
           concat_ws(',',
               if(l.order_date IS DISTINCT FROM date_trunc('second', o.order_date),
                  'order_date', NULL),
               if(l.online_order IS DISTINCT FROM o.online_order_flag, 'online_order', NULL),
               if(l.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
               if(nullif(l.store_id, 0) IS DISTINCT FROM o.store_id, 'store_id', NULL),
               if(l.sales_person_id IS DISTINCT FROM o.sales_person_id, 'sales_person_id', NULL),
               if(l.billtoaddressid IS DISTINCT FROM o.bill_to_address_id, 'billtoaddressid', NULL),
               if(l.shiptoaddressid IS DISTINCT FROM o.ship_to_address_id, 'shiptoaddressid', NULL),
               if(l.subtotal IS DISTINCT FROM o.sub_total, 'subtotal', NULL),
               if(l.taxamt IS DISTINCT FROM o.tax_amt, 'taxamt', NULL),
               if(l.freight IS DISTINCT FROM o.freight, 'freight', NULL),
               if(l.totaldue IS DISTINCT FROM o.total_due, 'totaldue', NULL),
               if(l.created_at IS DISTINCT FROM date_trunc('second', o.modified_date),
                  'created_at', NULL)
           ) AS differing
    FROM newest_headers l
    LEFT JOIN all_orders o ON o.sales_order_id = l.order_id
)
SELECT order_id, if(is_listed, 'differs', 'unlisted') AS status,
       if(is_listed, differing, '') AS differing_columns
FROM pairs
WHERE NOT is_listed OR differing <> ''
