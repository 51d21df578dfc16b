SELECT
    source_row, mat_number,
    round(num_of_containers::DECIMAL(19, 3) * container_capacity, 3)::DECIMAL(28, 3)
        AS kanban_quantity,
    source_row = min(source_row) OVER (PARTITION BY mat_number) AS is_first
FROM kanban
