-- builds on: parse_open_orders, line_products
SELECT
    mrp_controller, mat_number, mat_description,
    min(snapshot_date) AS first_seen,
    last_seen,
    coalesce(sum(orders_quantity) FILTER (snapshot_date = last_seen), 0)::DECIMAL(28, 3)
        AS last_quantity,
    if(
        EXISTS (FROM production_lines WHERE list_contains(controllers, mrp_controller)),
        'no_prefix', 'no_controller'
    ) AS reason
FROM (
    SELECT *, max(snapshot_date) OVER (PARTITION BY mrp_controller, mat_number, mat_description)
        AS last_seen
    FROM parse_open_orders
    ANTI JOIN line_products USING (mrp_controller, mat_description)
    WHERE mat_number IS NOT NULL
)
GROUP BY mrp_controller, mat_number, mat_description, last_seen
