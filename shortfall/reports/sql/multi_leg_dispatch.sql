-- builds on: prepare_open_orders
-- Lists every journey forwards, from its departure weekday, that visits no plant twice.
WITH RECURSIVE timetable AS (
    SELECT DISTINCT *, if(arrival_day = ship_day, 7, (arrival_day - ship_day + 7) % 7) AS travel
    FROM route_legs
), journeys AS (
    SELECT [production_site, delivery_plant] AS stops, arrival_day, travel AS duration
    FROM timetable
    UNION
    SELECT
        list_append(j.stops, leg.delivery_plant),
        leg.arrival_day,
        j.duration + (leg.ship_day - j.arrival_day + 7) % 7 + leg.travel
    FROM journeys AS j
    JOIN timetable AS leg ON leg.production_site = j.stops[-1]
    WHERE NOT list_contains(j.stops, leg.delivery_plant)
), best AS (
    SELECT
        stops[1] AS origin, stops[-1] AS destination, wanted,
        (duration + (wanted - arrival_day + 7) % 7)::INT AS lead_days,
        (len(stops) - 1)::INT AS legs
    FROM journeys, range(7) AS week(wanted)
    QUALIFY row_number()
        OVER (PARTITION BY origin, destination, wanted ORDER BY lead_days, legs) = 1
)
SELECT
    snapshot_date, customer_order_number, customer_order_position, production_site,
    delivery_plant, dispatch_date_original, dispatch_date,
    dispatch_date_original - lead_days AS best_dispatch_date,
    legs
FROM prepare_open_orders
LEFT JOIN best
    ON origin = production_site AND destination = delivery_plant
    AND wanted = isodow(dispatch_date_original) - 1
WHERE production_site <> delivery_plant AND dispatch_date_original IS NOT NULL
