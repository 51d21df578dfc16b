-- builds on: line_products, kanban_quantities
SELECT
    l.line, s.mat_number, s.plant,
    first(s.mat_description ORDER BY s.source_row) AS mat_description,
    (
        first(s.safety_stock + coalesce(k.kanban_quantity, 0) ORDER BY s.source_row)
            FILTER (s.safety_stock IS NOT NULL)
    )::DECIMAL(28, 3) AS safety_stock
FROM safety_stock AS s
JOIN line_products AS l USING (department, mrp_controller, mat_description)
LEFT JOIN departments AS d USING (department)
LEFT JOIN kanban_quantities AS k
    ON k.is_first AND k.mat_number = if(s.plant = d.kanban_plant, s.mat_number, NULL)
WHERE s.mat_number NOT LIKE '99%' AND s.plant IS NOT NULL
GROUP BY l.line, s.mat_number, s.plant
