-- builds on: lookup_stock_indicators, lookup_delivery_plants
SELECT
    customer_order_number, customer_order_position,
    i.special_stock_indicator AS item_indicator,
    r.special_stock_indicator AS requirement_indicator,
    if(i.special_stock_indicator IS NULL, 'no_order_item', 'differs') AS finding
FROM lookup_stock_indicators AS r
LEFT JOIN lookup_delivery_plants AS i USING (customer_order_number, customer_order_position)
WHERE i.special_stock_indicator IS DISTINCT FROM r.special_stock_indicator
