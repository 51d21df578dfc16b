-- builds on: allocate_supply_to_orders
SELECT
    snapshot_date, customer_order_number,
    count(DISTINCT customer_order_position) AS item_count,
    count(DISTINCT customer_order_position) FILTER (open_quantity > 0) AS short_items,
    bool_and(open_quantity = 0) AS complete,
    first(line ORDER BY dispatch_date NULLS LAST, line) FILTER (open_quantity > 0) AS blocking_line,
    min(dispatch_date) FILTER (open_quantity > 0) AS blocking_date
FROM allocate_supply_to_orders
GROUP BY snapshot_date, customer_order_number
