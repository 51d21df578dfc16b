-- builds on: scheduled_orders
SELECT * EXCLUDE (received_at) FROM scheduled_orders
