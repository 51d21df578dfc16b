-- builds on: transit_with_orders
SELECT
    row_number() OVER (ORDER BY source_row, customer_order_number, customer_order_position)::INT
        AS row_rank,
    *
FROM transit_with_orders
WHERE mat_number = (
    SELECT mat_number
    FROM in_transit
    WHERE mat_number IS NOT NULL
    GROUP BY mat_number
    ORDER BY count(*) DESC, mat_number
    LIMIT 1
)
QUALIFY row_rank <= 25
