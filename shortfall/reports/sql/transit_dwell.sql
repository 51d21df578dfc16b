WITH sightings AS (
    SELECT *, max(snapshot_date) OVER (
        PARTITION BY export_site, purchase_order_number, purchase_order_position
    ) AS last_seen
    FROM (SELECT *, max(snapshot_date) OVER (PARTITION BY export_site) AS newest FROM in_transit)
    WHERE transit_quantity > 0
        AND purchase_order_number IS NOT NULL AND purchase_order_position IS NOT NULL
)
SELECT
    export_site, purchase_order_number, purchase_order_position,
    first(mat_number ORDER BY snapshot_date, source_row) AS mat_number,
    first(plant ORDER BY snapshot_date, source_row) AS plant,
    min(snapshot_date) AS first_seen,
    last_seen,
    count(DISTINCT snapshot_date)::INT AS snapshots,
    (last_seen - min(snapshot_date) + 1)::INT AS dwell_days,
    (sum(transit_quantity) FILTER (snapshot_date = last_seen))::DECIMAL(28, 3) AS last_quantity,
    last_seen = newest AS still_open
FROM sightings
GROUP BY export_site, purchase_order_number, purchase_order_position, last_seen, newest
