-- builds on: item_transitions
SELECT
    snapshot_date, customer_order_number, customer_order_position,
    CASE WHEN old_quantity IS NULL THEN 'new' WHEN new_quantity IS NULL THEN 'closed'
        ELSE 'changed' END AS change_kind,
    old_quantity, new_quantity, old_date, new_date
FROM item_transitions
WHERE previous_date IS NOT NULL
