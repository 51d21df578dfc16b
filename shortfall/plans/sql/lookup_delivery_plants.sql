-- builds on: first_order_items
SELECT *
FROM first_order_items
WHERE customer_order_number IN (SELECT customer_order_number FROM open_orders)
