-- builds on: kanban_quantities, safety_stock_targets
WITH targets AS (
    SELECT mat_number, safety_stock AS level
    FROM safety_stock_targets
    JOIN production_lines USING (line)
    JOIN departments USING (department)
    WHERE plant = kanban_plant
), judged AS (
    SELECT source_row, mat_number, kanban_quantity, CASE
        WHEN mat_number IS NULL THEN 'no_material'
        WHEN NOT is_first THEN 'later_row'
        WHEN kanban_quantity IS NULL THEN 'no_quantity'
        WHEN mat_number NOT IN (SELECT mat_number FROM targets) THEN 'no_target'
        WHEN mat_number NOT IN (SELECT mat_number FROM targets WHERE level IS NOT NULL)
            THEN 'null_level'
    END AS reason
    FROM kanban_quantities
)
SELECT * FROM judged WHERE reason IS NOT NULL
