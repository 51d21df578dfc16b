-- builds on: in_transit_supply, needs_with_transit, demand_by_horizon
WITH stranded AS (
    SELECT
        snapshot_date, export_site, mat_number, plant,
        if(
            customer_order_number = 'general_stock_position'
                AND customer_order_position = 'general_stock_position',
            'no_safety_target', 'no_open_order'
        ) AS reason,
        count(*) AS supply_rows,
        sum(transit_quantity)::DECIMAL(28, 3) AS transit_quantity
    FROM in_transit_supply
    ANTI JOIN (
        SELECT
            snapshot_date, transit_site AS export_site, mat_number, delivery_plant AS plant,
            customer_order_number, customer_order_position
        FROM needs_with_transit
        JOIN departments USING (department)
    ) USING (
        snapshot_date, export_site, mat_number, plant, customer_order_number,
        customer_order_position
    )
    WHERE snapshot_date IN (SELECT snapshot_date FROM open_orders)
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM demand_by_horizon AS d
    WHERE d.snapshot_date = s.snapshot_date
        AND d.mat_number = s.mat_number
        AND d.delivery_plant = s.plant
) AS has_demand
FROM stranded AS s
