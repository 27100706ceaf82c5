WITH keyed AS (
    SELECT *, relation[5:] AS kind, CASE relation
        WHEN 'src_sales_order_header' THEN salesorderid
        WHEN 'src_sales_order_detail' THEN salesorderdetailid
        WHEN 'src_customer' THEN customerid
        WHEN 'src_email_address' THEN emailaddressid
        WHEN 'src_address' THEN addressid
        WHEN 'src_product' THEN productid
        WHEN 'src_product_subcategory' THEN productsubcategoryid
        WHEN 'src_product_category' THEN productcategoryid
        WHEN 'src_sales_territory' THEN territoryid
        WHEN 'src_state_province' THEN stateprovinceid
        WHEN 'src_country_region' THEN countryregionid
        ELSE businessentityid END AS id,
        if(relation = 'src_business_entity_address', addressid, 0) AS second_id
    FROM source_relations WHERE starts_with(relation, 'src_')
), r AS (
    SELECT *, regexp_replace(concat(firstname, ' ', lastname),
                             '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS full_name
    FROM keyed WHERE id IS NOT NULL AND second_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, id, second_id ORDER BY row_id) = 1
), orders AS (
    SELECT h.id, h.orderdate, h.onlineorderflag, h.totaldue, h.salespersonid,
           a.id AS account_id, a.personid, a.storeid,
           min(t.name) OVER (PARTITION BY a.storeid) AS territory
    FROM r h
    LEFT JOIN r a ON a.kind = 'customer' AND a.id = h.customerid
    LEFT JOIN r t ON t.kind = 'sales_territory' AND t.id = a.territoryid
    WHERE h.kind = 'sales_order_header' AND h.orderdate >= TIMESTAMP '2010-01-01'
), people AS (
    SELECT p.id, p.full_name, e.emailaddress, a.city, s.name AS state, c.name AS country
    FROM r p
    LEFT JOIN r e ON e.kind = 'email_address' AND e.businessentityid = p.id
    LEFT JOIN r l ON l.kind = 'business_entity_address' AND l.id = p.id
    LEFT JOIN r a ON a.kind = 'address' AND a.id = l.addressid
    LEFT JOIN r s ON s.kind = 'state_province' AND s.id = a.stateprovinceid
    LEFT JOIN r c ON c.kind = 'country_region' AND c.countryregioncode = s.countryregioncode
    WHERE p.kind = 'person'
    QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY e.emailaddress, a.city, s.name, c.name) = 1
), sales AS (
    SELECT 'internet' AS channel, o.*, account_id AS buyer_pk,
           if(account_id IS NULL, NULL, coalesce(full_name, '')) AS buyer_name,
           nullif(emailaddress, '') AS email, nullif(city, '') AS city,
           nullif(state, '') AS state, nullif(country, '') AS country
    FROM orders o LEFT JOIN people p ON p.id = o.personid
    WHERE onlineorderflag
    UNION ALL
    SELECT 'reseller', o.*, o.storeid, s.name, NULL, NULL, NULL, territory
    FROM orders o LEFT JOIN r s ON s.kind = 'store' AND s.id = o.storeid
    WHERE o.storeid IS NOT NULL
)
SELECT channel, o.id AS sale_pk, o.orderdate::DATE AS date_actual, p.id AS product_pk,
       p.name AS product_name, c.name AS product_category, buyer_pk, buyer_name,
       d.orderqty AS quantity, d.unitprice AS unit_price, o.totaldue AS total,
       email, o.city, state, country,
       if(staff.id IS NULL, NULL, coalesce(n.full_name, '')) AS salesperson_name
FROM sales o
JOIN r d ON d.kind = 'sales_order_detail' AND d.salesorderid = o.id
LEFT JOIN r p ON p.kind = 'product' AND p.id = d.productid
LEFT JOIN r s ON s.kind = 'product_subcategory' AND s.id = p.productsubcategoryid
LEFT JOIN r c ON c.kind = 'product_category' AND c.id = s.productcategoryid
LEFT JOIN r staff ON staff.kind = 'sales_person' AND staff.id = o.salespersonid
LEFT JOIN r e ON e.kind = 'employee' AND e.id = staff.id
LEFT JOIN r n ON n.kind = 'person' AND n.id = e.id
