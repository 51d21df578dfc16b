-- builds on: complete_item_reads
SELECT
    source_row, pulled_at, customer_order_number, customer_order_position,
    lag(delivery_plant) OVER in_time AS old_plant,
    delivery_plant AS new_plant,
    lag(special_stock_indicator) OVER in_time AS old_indicator,
    special_stock_indicator AS new_indicator
FROM complete_item_reads
WINDOW in_time AS (
    PARTITION BY customer_order_number, customer_order_position ORDER BY pulled_at, source_row
)
QUALIFY old_plant <> new_plant OR old_indicator <> new_indicator
