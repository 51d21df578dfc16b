-- builds on: line_orders
SELECT
    snapshot_date, line,
    count(*) AS order_rows,
    count(*) FILTER (epoch(received_at) >= epoch(snapshot_date + 1)) AS late_rows,
    coalesce(sum(orders_quantity), 0)::DECIMAL(28, 3) AS orders_quantity,
    coalesce(sum(orders_quantity_3_days), 0)::DECIMAL(28, 3) AS orders_quantity_3_days,
    coalesce(sum(orders_quantity_5_days), 0)::DECIMAL(28, 3) AS orders_quantity_5_days,
    coalesce(sum(orders_quantity_10_days), 0)::DECIMAL(28, 3) AS orders_quantity_10_days
FROM line_orders
GROUP BY ALL
