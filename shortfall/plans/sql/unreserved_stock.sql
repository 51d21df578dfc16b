SELECT source_row, snapshot_date, mat_number, delivery_plant, storage_location, stock_quantity
FROM stock
WHERE customer_order_number IS NULL
