-- builds on: net_requirements, order_calendar
WITH short_days AS (
    SELECT
        line, mat_number, delivery_plant, snapshot_date, place, next_date,
        sum(to_be_produced_gr_c_3_days) AS shortage
    FROM net_requirements
    JOIN order_calendar USING (snapshot_date)
    GROUP BY ALL
    HAVING shortage > 0
), starts AS (
    SELECT *, CASE WHEN lag(place) OVER over_time IS DISTINCT FROM place - 1
        THEN snapshot_date END AS started
    FROM short_days
    WINDOW over_time AS (PARTITION BY line, mat_number, delivery_plant ORDER BY place)
)
SELECT
    line, mat_number, delivery_plant, first_date,
    max(snapshot_date) AS last_date,
    count(*)::INT AS snapshots,
    max(shortage)::DECIMAL(28, 3) AS peak_shortage,
    bool_or(next_date IS NULL) AS ongoing
FROM (
    SELECT *, max(started) OVER (PARTITION BY line, mat_number, delivery_plant ORDER BY place)
        AS first_date
    FROM starts
)
GROUP BY ALL
