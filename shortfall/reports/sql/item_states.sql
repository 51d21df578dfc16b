-- builds on: parse_open_orders
SELECT
    snapshot_date, customer_order_number, customer_order_position,
    coalesce(sum(orders_quantity), 0)::DECIMAL(28, 3) AS orders_quantity,
    min(dispatch_date_original) AS requested_date
FROM parse_open_orders
WHERE customer_order_number IS NOT NULL AND customer_order_position IS NOT NULL
GROUP BY ALL
