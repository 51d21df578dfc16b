-- builds on: demand_by_horizon
SELECT
    *,
    if(special_stock_indicator = 'general_stock', 'general_stock_position', customer_order_number)
        AS pool_number,
    if(special_stock_indicator = 'general_stock', 'general_stock_position', customer_order_position)
        AS pool_position
FROM demand_by_horizon
