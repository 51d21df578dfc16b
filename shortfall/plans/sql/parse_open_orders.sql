-- builds on: typed_orders
SELECT * EXCLUDE (received_at, quantity_text, date_text) FROM typed_orders
