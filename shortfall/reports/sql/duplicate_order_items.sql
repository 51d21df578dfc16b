-- builds on: typed_orders
SELECT
    snapshot_date, customer_order_number, customer_order_position, mat_number,
    count(*) AS order_rows,
    count(DISTINCT [quantity_text, date_text]) AS variants,
    coalesce(sum(orders_quantity), 0)::DECIMAL(28, 3) AS orders_quantity
FROM typed_orders
WHERE customer_order_number IS NOT NULL
    AND customer_order_position IS NOT NULL
    AND mat_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
