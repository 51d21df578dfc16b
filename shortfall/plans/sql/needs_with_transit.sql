-- builds on: demand_by_horizon, safety_stock_targets, order_calendar, in_transit_supply
WITH needs AS (
    SELECT *, true AS is_order FROM demand_by_horizon
    UNION ALL BY NAME
    SELECT
        snapshot_date, line, mat_number, plant AS delivery_plant, mat_description, safety_stock,
        'general_stock_position' AS customer_order_number,
        'general_stock_position' AS customer_order_position,
        'general_stock' AS special_stock_indicator,
        false AS is_order
    FROM safety_stock_targets, order_calendar
)
SELECT
    n.snapshot_date, n.line, n.mat_number, n.delivery_plant, n.customer_order_number,
    n.customer_order_position, n.mat_description, n.special_stock_indicator, n.is_order,
    coalesce(n.orders_quantity, 0) AS orders_quantity,
    coalesce(n.orders_quantity_3_days, 0) AS orders_quantity_3_days,
    coalesce(n.orders_quantity_5_days, 0) AS orders_quantity_5_days,
    coalesce(n.orders_quantity_10_days, 0) AS orders_quantity_10_days,
    coalesce(n.safety_stock, 0) AS safety_stock,
    coalesce(t.transit_quantity, 0) AS transit_quantity,
    n.dispatch_date, l.department
FROM needs AS n
JOIN production_lines AS l USING (line)
LEFT JOIN departments AS d USING (department)
LEFT JOIN in_transit_supply AS t
    ON t.snapshot_date = n.snapshot_date
    AND t.export_site = d.transit_site
    AND t.mat_number = n.mat_number
    AND t.plant = n.delivery_plant
    AND t.customer_order_number = n.customer_order_number
    AND t.customer_order_position = n.customer_order_position
