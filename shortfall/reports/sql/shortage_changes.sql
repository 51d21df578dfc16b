-- builds on: net_requirements, order_calendar
WITH every_day AS (
    SELECT
        snapshot_date, line, mat_number, delivery_plant,
        coalesce(sum(to_be_produced_all), 0) AS shortage,
        coalesce(sum(orders_quantity), 0) AS ordered,
        coalesce(sum(safety_stock), 0) AS safety,
        coalesce(sum(stock_quantity), 0) AS stocked,
        coalesce(sum(transit_quantity), 0) AS transit
    FROM (
        FROM order_calendar,
            (SELECT DISTINCT line, mat_number, delivery_plant FROM net_requirements)
    )
    LEFT JOIN net_requirements USING (snapshot_date, line, mat_number, delivery_plant)
    GROUP BY ALL
)
SELECT
    snapshot_date, line, mat_number, delivery_plant,
    (shortage - lag(shortage) OVER over_time)::DECIMAL(28, 3) AS shortage_change,
    (ordered - lag(ordered) OVER over_time)::DECIMAL(28, 3) AS orders_change,
    (safety - lag(safety) OVER over_time)::DECIMAL(28, 3) AS safety_change,
    (stocked - lag(stocked) OVER over_time)::DECIMAL(28, 3) AS stock_change,
    (transit - lag(transit) OVER over_time)::DECIMAL(28, 3) AS transit_change
FROM every_day
WINDOW over_time AS (PARTITION BY line, mat_number, delivery_plant ORDER BY snapshot_date)
QUALIFY shortage_change <> 0
