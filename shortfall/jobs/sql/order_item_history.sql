-- builds on: item_transitions
SELECT
    customer_order_number, customer_order_position,
    snapshot_date AS valid_from,
    lead(snapshot_date) OVER (
        PARTITION BY customer_order_number, customer_order_position ORDER BY snapshot_date
    ) AS valid_to,
    new_quantity AS orders_quantity,
    new_date AS requested_date
FROM item_transitions
QUALIFY new_quantity IS NOT NULL
