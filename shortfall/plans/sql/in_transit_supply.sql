WITH underway AS (
    FROM in_transit WHERE transit_quantity > 0 AND mat_number IS NOT NULL AND plant IS NOT NULL
)
SELECT
    snapshot_date, export_site, mat_number, plant,
    coalesce(nullif(a.customer_order_number, ''), 'general_stock_position')
        AS customer_order_number,
    coalesce(nullif(a.customer_order_position, ''), 'general_stock_position')
        AS customer_order_position,
    true AS reserved,
    transit_quantity::DECIMAL(28, 3) AS transit_quantity
FROM underway
LEFT JOIN (SELECT DISTINCT * FROM po_assignments) AS a
    USING (purchase_order_number, purchase_order_position)
WHERE special_stock_indicator = 'E'
UNION ALL
SELECT
    snapshot_date, export_site, mat_number, plant,
    'general_stock_position', 'general_stock_position', false,
    sum(transit_quantity)::DECIMAL(28, 3)
FROM underway
WHERE special_stock_indicator IS DISTINCT FROM 'E'
GROUP BY snapshot_date, export_site, mat_number, plant
