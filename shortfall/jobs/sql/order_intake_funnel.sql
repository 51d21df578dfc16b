-- builds on: typed_orders, first_order_items, line_products
SELECT
    snapshot_date,
    CASE
        WHEN mat_number IS NULL THEN 'no_material'
        WHEN production_site IS NULL THEN 'no_site'
        WHEN delivery_plant IS NULL THEN 'no_order_item'
        WHEN on_a_line IS NULL THEN 'no_line'
        WHEN production_site <> delivery_plant AND has_route IS NULL THEN 'no_route'
        WHEN orders_quantity IS NULL THEN 'bad_quantity'
        WHEN dispatch_date_original IS NULL THEN 'bad_date'
        ELSE 'counted'
    END AS outcome,
    count(*) AS order_rows,
    coalesce(sum(orders_quantity), 0)::DECIMAL(28, 3) AS orders_quantity
FROM typed_orders
LEFT JOIN controller_sites USING (mrp_controller)
LEFT JOIN first_order_items USING (customer_order_number, customer_order_position)
LEFT JOIN (SELECT DISTINCT mrp_controller, mat_description, true AS on_a_line FROM line_products)
    USING (mrp_controller, mat_description)
LEFT JOIN (SELECT DISTINCT production_site, delivery_plant, true AS has_route FROM route_legs)
    USING (production_site, delivery_plant)
GROUP BY 1, 2
