-- builds on: prepare_open_orders
SELECT
    snapshot_date, production_site, delivery_plant, departure_date,
    count(*) AS order_rows,
    count(DISTINCT receiver) AS receivers,
    coalesce(sum(orders_quantity), 0)::DECIMAL(28, 3) AS orders_quantity,
    coalesce(sum(orders_quantity) FILTER (dispatch_date < snapshot_date), 0)::DECIMAL(28, 3)
        AS missed_quantity
FROM (
    SELECT *, if(dispatch_date >= snapshot_date, dispatch_date, (
        SELECT min(o.snapshot_date + ahead::INT)
        FROM route_legs AS leg, range(7) AS days(ahead)
        WHERE leg.production_site = o.production_site AND leg.delivery_plant = o.delivery_plant
            AND isodow(o.snapshot_date + ahead::INT) - 1 = leg.ship_day
    )) AS departure_date
    FROM prepare_open_orders AS o
    WHERE production_site <> delivery_plant AND dispatch_date IS NOT NULL
)
GROUP BY ALL
