-- builds on: first_order_items, complete_item_reads
SELECT * EXCLUDE (source_row)
FROM (FROM first_order_items UNION ALL BY NAME FROM complete_item_reads)
QUALIFY row_number() OVER (
    PARTITION BY customer_order_number, customer_order_position
    ORDER BY pulled_at DESC NULLS LAST, source_row DESC
) = 1
