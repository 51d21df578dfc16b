-- builds on: needs_with_transit, on_hand_stock
WITH pooled AS (
    SELECT
        snapshot_date, department, line, mat_number, delivery_plant, special_stock_indicator,
        if(bool_or(is_order), 'grouped_orders', 'general_stock_position') AS pool_key,
        first(
            mat_description
            ORDER BY is_order DESC, customer_order_number, customer_order_position, mat_description
        ) AS mat_description,
        sum(orders_quantity) AS orders_quantity,
        sum(orders_quantity_3_days) AS orders_quantity_3_days,
        sum(orders_quantity_5_days) AS orders_quantity_5_days,
        sum(orders_quantity_10_days) AS orders_quantity_10_days,
        sum(safety_stock) AS safety_stock,
        sum(transit_quantity) AS transit_quantity,
        list({'due': dispatch_date, 'quantity': orders_quantity}) AS schedule
    FROM needs_with_transit
    WHERE special_stock_indicator = 'general_stock'
    GROUP BY snapshot_date, department, line, mat_number, delivery_plant, special_stock_indicator
), free_stock AS (
    SELECT snapshot_date, department, mat_number, delivery_plant, sum(stock_quantity) AS quantity
    FROM on_hand_stock
    WHERE NOT reserved
    GROUP BY ALL
)
SELECT
    pooled.* EXCLUDE (pool_key),
    pool_key AS customer_order_number,
    pool_key AS customer_order_position,
    coalesce(free_stock.quantity, 0) AS stock_quantity
FROM pooled
LEFT JOIN free_stock USING (snapshot_date, department, mat_number, delivery_plant)
UNION ALL BY NAME
SELECT
    n.* EXCLUDE (is_order, dispatch_date),
    [{'due': n.dispatch_date, 'quantity': n.orders_quantity}] AS schedule,
    coalesce(s.stock_quantity, 0) AS stock_quantity
FROM needs_with_transit AS n
LEFT JOIN on_hand_stock AS s
    USING (snapshot_date, department, mat_number, customer_order_number, customer_order_position)
WHERE n.special_stock_indicator <> 'general_stock'
