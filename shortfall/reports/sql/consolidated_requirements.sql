-- builds on: pooled_demand, safety_stock_targets, order_calendar, in_transit_supply, on_hand_stock
WITH pools AS (
    SELECT
        snapshot_date, line, mat_number, delivery_plant, pool_number, pool_position,
        coalesce(sum(orders_quantity), 0) AS ordered,
        coalesce(sum(safety_stock), 0) AS safety
    FROM (
        FROM pooled_demand
        UNION ALL BY NAME
        SELECT
            snapshot_date, line, mat_number, plant AS delivery_plant, safety_stock,
            'general_stock_position' AS pool_number, 'general_stock_position' AS pool_position
        FROM safety_stock_targets, order_calendar
    )
    GROUP BY ALL
), supplied AS (
    SELECT
        p.*,
        coalesce((
            SELECT sum(t.transit_quantity)
            FROM in_transit_supply AS t
            WHERE t.snapshot_date = p.snapshot_date AND t.export_site = d.transit_site
                AND t.mat_number = p.mat_number AND t.plant = p.delivery_plant
                AND t.customer_order_number = p.pool_number
                AND t.customer_order_position = p.pool_position
        ), 0) AS transit,
        coalesce(CASE WHEN pool_number = 'general_stock_position' AND pool_position = pool_number
            THEN (
                SELECT sum(s.stock_quantity)
                FROM on_hand_stock AS s
                WHERE s.snapshot_date = p.snapshot_date AND s.department = l.department
                    AND s.mat_number = p.mat_number AND s.delivery_plant = p.delivery_plant
                    AND NOT s.reserved
            ) ELSE (
                SELECT sum(s.stock_quantity)
                FROM on_hand_stock AS s
                WHERE s.snapshot_date = p.snapshot_date AND s.department = l.department
                    AND s.mat_number = p.mat_number AND s.customer_order_number = p.pool_number
                    AND s.customer_order_position = p.pool_position
            )
        END, 0) AS stocked
    FROM pools AS p
    JOIN production_lines AS l USING (line)
    LEFT JOIN departments AS d USING (department)
)
SELECT
    snapshot_date, line, mat_number, delivery_plant,
    pool_number AS customer_order_number,
    pool_position AS customer_order_position,
    ordered::DECIMAL(28, 3) AS orders_quantity,
    safety::DECIMAL(28, 3) AS safety_stock,
    transit::DECIMAL(28, 3) AS transit_quantity,
    stocked::DECIMAL(28, 3) AS stock_quantity,
    greatest(0, ordered + safety - stocked - transit)::DECIMAL(28, 3) AS to_be_produced_all,
    greatest(0, ordered - stocked - transit)::DECIMAL(28, 3) AS to_be_produced_gr_c
FROM supplied
