-- builds on: scheduled_orders, line_products, working_day_cutoffs
SELECT
    o.*, l.line, l.department,
    CASE WHEN dispatch_date <= cutoff_3 THEN orders_quantity END AS orders_quantity_3_days,
    CASE WHEN dispatch_date <= cutoff_5 THEN orders_quantity END AS orders_quantity_5_days,
    CASE WHEN dispatch_date <= cutoff_10 THEN orders_quantity END AS orders_quantity_10_days
FROM scheduled_orders AS o
JOIN line_products AS l USING (mrp_controller, mat_description)
JOIN (
    SELECT
        snapshot_date,
        max(cutoff_date) FILTER (horizon = 3) AS cutoff_3,
        max(cutoff_date) FILTER (horizon = 5) AS cutoff_5,
        max(cutoff_date) FILTER (horizon = 10) AS cutoff_10
    FROM working_day_cutoffs
    GROUP BY ALL
) USING (snapshot_date)
