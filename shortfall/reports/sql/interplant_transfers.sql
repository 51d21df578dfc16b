-- builds on: general_pools
WITH offers AS (
    SELECT *, sum(offer) OVER (
        PARTITION BY snapshot_date, line, mat_number ORDER BY offer DESC, from_plant
    ) AS offered
    FROM (
        SELECT
            snapshot_date, line, mat_number, delivery_plant AS from_plant,
            stock_quantity + least(0, transit_quantity - orders_quantity - safety_stock)
                AS offer
        FROM general_pools
        WHERE to_be_produced_gr_c = 0
    )
    WHERE offer > 0
), wants AS (
    SELECT
        snapshot_date, line, mat_number, delivery_plant AS to_plant, to_be_produced_gr_c AS need,
        sum(to_be_produced_gr_c) OVER (
            PARTITION BY snapshot_date, line, mat_number
            ORDER BY to_be_produced_gr_c DESC, delivery_plant
        ) AS needed
    FROM general_pools
    WHERE to_be_produced_gr_c > 0
)
SELECT
    snapshot_date, line, mat_number, from_plant, to_plant,
    (least(offered, needed) - greatest(offered - offer, needed - need))::DECIMAL(28, 3)
        AS transfer_quantity,
    EXISTS (FROM route_legs WHERE production_site = from_plant AND delivery_plant = to_plant)
        AS direct_route
FROM offers
JOIN wants USING (snapshot_date, line, mat_number)
WHERE offered > needed - need AND needed > offered - offer
