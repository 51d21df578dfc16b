-- builds on: item_states, order_calendar
-- Every item on every day of the calendar, wherever it differs from the day before.
SELECT
    snapshot_date, previous_date, customer_order_number, customer_order_position,
    lag(orders_quantity) OVER over_time AS old_quantity,
    orders_quantity AS new_quantity,
    lag(requested_date) OVER over_time AS old_date,
    requested_date AS new_date
FROM (
    FROM order_calendar,
        (SELECT DISTINCT customer_order_number, customer_order_position FROM item_states)
)
LEFT JOIN item_states USING (snapshot_date, customer_order_number, customer_order_position)
WINDOW over_time AS (
    PARTITION BY customer_order_number, customer_order_position ORDER BY snapshot_date
)
QUALIFY old_quantity IS DISTINCT FROM new_quantity OR old_date IS DISTINCT FROM new_date
