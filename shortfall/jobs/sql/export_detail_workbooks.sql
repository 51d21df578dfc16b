-- builds on: net_requirements
SELECT
    snapshot_date AS run_date,
    coalesce(list_aggregate(controllers, 'string_agg', '_'), '') AS controller_label,
    n.* EXCLUDE (snapshot_date)
FROM net_requirements AS n
JOIN production_lines USING (line)
WHERE snapshot_date = (SELECT max(snapshot_date) FROM open_orders)
