-- builds on: decode_erp_records
SELECT
    customer_order_number, customer_order_position,
    first(special_stock_indicator ORDER BY source_row) AS special_stock_indicator
FROM decode_erp_records
WHERE table_name = 'order_requirements'
    AND customer_order_number IN (SELECT customer_order_number FROM open_orders)
GROUP BY customer_order_number, customer_order_position
