-- builds on: parse_open_orders, padded_stock
SELECT
    snapshot_date, mat_number, customer_order_number, customer_order_position, orders_quantity,
    source_row AS stock_row, delivery_plant AS stock_plant, stock_quantity
FROM parse_open_orders
JOIN padded_stock USING (snapshot_date, mat_number, customer_order_number, customer_order_position)
