-- builds on: prepare_open_orders, line_products
SELECT
    snapshot_date, a.line AS line_a, b.line AS line_b,
    count(*) AS order_rows,
    count(DISTINCT mat_number) AS materials,
    coalesce(sum(orders_quantity), 0)::DECIMAL(28, 3) AS orders_quantity
FROM prepare_open_orders
JOIN line_products AS a USING (mrp_controller, mat_description)
JOIN line_products AS b USING (mrp_controller, mat_description)
WHERE a.line < b.line
GROUP BY ALL
