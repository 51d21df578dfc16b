-- builds on: decode_erp_records
SELECT * EXCLUDE (table_name, purchase_order_number, purchase_order_position)
FROM decode_erp_records
WHERE table_name = 'order_items'
    AND '' NOT IN (customer_order_number, customer_order_position, delivery_plant)
