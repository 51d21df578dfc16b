-- builds on: line_orders
SELECT
    snapshot_date, line, mat_number, delivery_plant, customer_order_number,
    customer_order_position, mat_description, special_stock_indicator, dispatch_date,
    orders_quantity, orders_quantity_3_days, orders_quantity_5_days, orders_quantity_10_days
FROM line_orders
