-- builds on: consolidated_requirements
SELECT * EXCLUDE (customer_order_number, customer_order_position)
FROM consolidated_requirements
WHERE customer_order_number = 'general_stock_position'
    AND customer_order_position = 'general_stock_position'
