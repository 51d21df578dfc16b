SELECT
    source_row, snapshot_date, export_site, mat_number, plant, transit_quantity,
    a.customer_order_number, a.customer_order_position
FROM (
    SELECT *, bool_or(special_stock_indicator = 'E')
        OVER (PARTITION BY snapshot_date, export_site, purchase_order_number) AS looked_up
    FROM in_transit
) AS t
LEFT JOIN (SELECT DISTINCT * FROM po_assignments) AS a
    ON a.purchase_order_number = if(t.looked_up, t.purchase_order_number, NULL)
    AND a.purchase_order_position = t.purchase_order_position
