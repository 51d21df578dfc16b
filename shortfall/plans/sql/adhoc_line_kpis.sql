-- builds on: prepare_open_orders, kanban_quantities, in_transit_supply, padded_stock
-- builds on: order_calendar, working_day_cutoffs
WITH targets AS (
    SELECT
        s.mat_number, s.plant AS delivery_plant,
        first(s.safety_stock + coalesce(k.kanban_quantity, 0) ORDER BY s.source_row)
            FILTER (s.safety_stock IS NOT NULL) AS safety
    FROM safety_stock AS s
    LEFT JOIN kanban_quantities AS k
        ON k.is_first AND k.mat_number = if(s.plant = '2750', s.mat_number, NULL)
    WHERE department = 'casework' AND mrp_controller = 'C10' AND mat_description LIKE 'CB%'
        AND s.mat_number NOT LIKE '99%' AND s.plant IS NOT NULL
    GROUP BY s.mat_number, s.plant
), needs AS (
    SELECT
        snapshot_date, mat_number, delivery_plant, customer_order_number, customer_order_position,
        special_stock_indicator = 'general_stock' AS pooled,
        orders_quantity AS ordered,
        if(dispatch_date <= soon.cutoff_date, orders_quantity, 0) AS within_2,
        if(dispatch_date <= later.cutoff_date, orders_quantity, 0) AS within_15
    FROM prepare_open_orders
    JOIN (FROM working_day_cutoffs WHERE horizon = 2) AS soon USING (snapshot_date)
    JOIN (FROM working_day_cutoffs WHERE horizon = 15) AS later USING (snapshot_date)
    WHERE mrp_controller = 'C10' AND mat_description LIKE 'CB%'
    UNION ALL BY NAME
    SELECT
        snapshot_date, targets.*, true AS pooled,
        'general_stock_position' AS customer_order_number,
        'general_stock_position' AS customer_order_position
    FROM targets, order_calendar
), met AS (
    FROM needs
    LEFT JOIN (SELECT *, plant AS delivery_plant FROM in_transit_supply WHERE export_site = '2750')
        USING (
            snapshot_date, mat_number, delivery_plant, customer_order_number,
            customer_order_position
        )
), counted_stock AS (
    FROM padded_stock WHERE storage_location IN ('0011', '0012', 'FGA', '0090')
), netted AS (
    FROM (
        SELECT
            snapshot_date, mat_number, delivery_plant,
            sum(ordered) AS ordered, sum(within_2) AS within_2, sum(within_15) AS within_15,
            sum(safety) AS safety, sum(transit_quantity) AS transit_quantity
        FROM met
        WHERE pooled
        GROUP BY ALL
    )
    LEFT JOIN (
        SELECT snapshot_date, mat_number, delivery_plant, sum(stock_quantity) AS stock_quantity
        FROM counted_stock
        WHERE customer_order_number IS NULL
        GROUP BY ALL
    ) USING (snapshot_date, mat_number, delivery_plant)
    UNION ALL BY NAME
    SELECT snapshot_date, ordered, within_2, within_15, transit_quantity, stock_quantity
    FROM met
    LEFT JOIN counted_stock
        USING (snapshot_date, mat_number, customer_order_number, customer_order_position)
    WHERE NOT pooled
)
SELECT
    snapshot_date,
    floor(sum(greatest(0, coalesce(ordered, 0) + coalesce(safety, 0) - supply)))::BIGINT
        AS orders_level_all,
    floor(sum(greatest(0, coalesce(ordered, 0) - supply)))::BIGINT AS orders_level_gr_c,
    floor(sum(greatest(0, coalesce(within_2, 0) - supply)))::BIGINT AS orders_level_gr_c_2,
    floor(sum(greatest(0, coalesce(within_15, 0) - supply)))::BIGINT AS orders_level_gr_c_15
FROM order_calendar
LEFT JOIN (
    SELECT *, coalesce(stock_quantity, 0) + coalesce(transit_quantity, 0) AS supply FROM netted
) USING (snapshot_date)
GROUP BY ALL
