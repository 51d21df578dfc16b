-- builds on: prepare_open_orders
SELECT
    mat_number,
    count(DISTINCT (customer_order_number, customer_order_position)) AS item_count,
    avg(orders_quantity::DOUBLE) AS mean_quantity,
    avg((special_stock_indicator <> 'general_stock')::DOUBLE) AS special_share
FROM prepare_open_orders
WHERE orders_quantity > 0
GROUP BY mat_number
