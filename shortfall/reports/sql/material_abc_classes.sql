-- builds on: parse_open_orders
WITH kept AS (
    SELECT mat_number, orders_quantity
    FROM parse_open_orders
    WHERE customer_order_number IS NOT NULL AND customer_order_position IS NOT NULL
        AND mat_number IS NOT NULL AND orders_quantity > 0
    QUALIFY snapshot_date = max(snapshot_date)
        OVER (PARTITION BY customer_order_number, customer_order_position, mat_number)
), ranked AS (
    SELECT
        *,
        row_number() OVER largest_first AS material_rank,
        sum(quantity) OVER largest_first AS so_far,
        sum(quantity) OVER () AS whole
    FROM (SELECT mat_number, sum(orders_quantity) AS quantity FROM kept GROUP BY ALL)
    WINDOW largest_first AS (ORDER BY quantity DESC, mat_number)
)
SELECT
    mat_number,
    quantity::DECIMAL(28, 3) AS orders_quantity,
    material_rank,
    so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN (so_far - quantity) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - quantity) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
