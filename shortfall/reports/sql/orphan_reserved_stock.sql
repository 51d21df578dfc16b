-- builds on: padded_stock
SELECT
    source_row, snapshot_date, mat_number, delivery_plant, customer_order_number,
    customer_order_position, stock_quantity,
    EXISTS (
        FROM open_orders AS o
        WHERE o.snapshot_date = s.snapshot_date
            AND o.customer_order_number = s.customer_order_number
    ) AS order_open
FROM padded_stock AS s
ANTI JOIN open_orders
    USING (snapshot_date, mat_number, customer_order_number, customer_order_position)
WHERE customer_order_number IS NOT NULL
    AND stock_quantity > 0
    AND snapshot_date IN (SELECT snapshot_date FROM open_orders)
