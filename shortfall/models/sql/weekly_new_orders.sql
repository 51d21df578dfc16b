-- builds on: parse_open_orders
SELECT
    mat_number,
    sum(if(snapshot_date BETWEEN '2026-06-15' AND '2026-06-21', orders_quantity, 0))::DECIMAL(28, 3)
        AS last_week_quantity,
    sum(if(snapshot_date BETWEEN '2026-06-22' AND '2026-06-28', orders_quantity, 0))::DECIMAL(28, 3)
        AS actual_quantity
FROM (
    FROM parse_open_orders
    WHERE customer_order_number IS NOT NULL AND customer_order_position IS NOT NULL
        AND mat_number IS NOT NULL AND orders_quantity > 0
    QUALIFY snapshot_date = min(snapshot_date)
        OVER (PARTITION BY customer_order_number, customer_order_position, mat_number)
)
GROUP BY mat_number
HAVING min(snapshot_date) < DATE '2026-06-22'
