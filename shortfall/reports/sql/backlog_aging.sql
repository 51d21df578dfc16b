-- builds on: demand_by_horizon
SELECT
    snapshot_date, line,
    CASE
        WHEN snapshot_date - dispatch_date > 30 THEN '31+'
        WHEN snapshot_date - dispatch_date > 7 THEN '8-30'
        WHEN snapshot_date > dispatch_date THEN '1-7'
        WHEN dispatch_date IS NOT NULL THEN 'not_due'
        ELSE 'no_date'
    END AS age_band,
    count(*) AS order_rows,
    count(DISTINCT customer_order_number) AS order_count,
    count(DISTINCT mat_number) AS materials,
    coalesce(sum(orders_quantity), 0)::DECIMAL(28, 3) AS orders_quantity
FROM demand_by_horizon
GROUP BY ALL
