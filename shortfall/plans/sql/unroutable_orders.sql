-- builds on: prepare_open_orders
SELECT
    snapshot_date, production_site, delivery_plant,
    count(*) AS order_rows,
    count(DISTINCT customer_order_number) AS order_count,
    coalesce(sum(orders_quantity), 0)::DECIMAL(28, 3) AS orders_quantity,
    min(customer_order_number) AS first_order
FROM prepare_open_orders
WHERE NOT routable
GROUP BY ALL
