-- builds on: item_states
SELECT
    customer_order_number, customer_order_position,
    min(snapshot_date) AS first_seen,
    max(snapshot_date) AS last_seen,
    count(*)::INT AS snapshots,
    first(requested_date ORDER BY snapshot_date) AS first_requested,
    last(requested_date ORDER BY snapshot_date) AS last_requested,
    last(orders_quantity ORDER BY snapshot_date) AS last_quantity
FROM item_states
GROUP BY customer_order_number, customer_order_position
