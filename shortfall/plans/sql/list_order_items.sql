-- builds on: demand_by_horizon
SELECT
    snapshot_date, line, mat_number, customer_order_number, customer_order_position,
    orders_quantity
FROM demand_by_horizon
WHERE dispatch_date <= DATE '2026-06-30'
