SELECT customer_order_number, customer_order_position, delivery_plant
FROM order_items
WHERE special_stock_indicator = 'E' AND delivery_plant <> ''
