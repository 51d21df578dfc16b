SELECT * EXCLUDE (source_row)
FROM order_items
QUALIFY source_row = min(source_row)
    OVER (PARTITION BY customer_order_number, customer_order_position)
