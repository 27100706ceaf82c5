WITH units AS (
    SELECT sales_order_detail_id, sales_order_id,
           (tax_amt::DECIMAL(28, 4) * 10000)::HUGEINT AS tax,
           (freight::DECIMAL(28, 4) * 10000)::HUGEINT AS freight,
           (greatest(line_total, 0)::DECIMAL(28, 4) * 10000)::HUGEINT AS worth
    FROM recent_lines
), weighted AS (
    SELECT *, if(max(worth) OVER (PARTITION BY sales_order_id) = 0, 1, worth) AS weight FROM units
), cut AS (
    SELECT *, tax * weight // sum(weight) OVER whole_order AS tax_cut,
           freight * weight // sum(weight) OVER whole_order AS freight_cut,
           row_number() OVER (whole_order ORDER BY weight DESC, sales_order_detail_id) = 1
               AS is_heaviest
    FROM weighted
    WINDOW whole_order AS (PARTITION BY sales_order_id)
), settled AS (
    SELECT *, tax_cut + if(is_heaviest, tax - sum(tax_cut) OVER same_order, 0) AS tax_units,
           freight_cut + if(is_heaviest, freight - sum(freight_cut) OVER same_order, 0)
               AS freight_units
    FROM cut
    WINDOW same_order AS (PARTITION BY sales_order_id)
)
SELECT sales_order_detail_id, sales_order_id,
       (tax_units::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS tax_share,
       (freight_units::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS freight_share
FROM settled
