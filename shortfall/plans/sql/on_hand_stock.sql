-- builds on: padded_stock
SELECT
    department, source_row, snapshot_date, mat_number, delivery_plant, storage_location,
    customer_order_number, customer_order_position,
    customer_order_number IS NOT NULL AS reserved,
    stock_quantity
FROM padded_stock
JOIN departments ON list_contains(storage_locations, storage_location)
WHERE mat_number IS NOT NULL
