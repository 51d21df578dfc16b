SELECT * REPLACE (
    repeat('0', 10 - length(customer_order_number)) || customer_order_number
        AS customer_order_number,
    repeat('0', 6 - length(customer_order_position)) || customer_order_position
        AS customer_order_position
)
FROM stock
