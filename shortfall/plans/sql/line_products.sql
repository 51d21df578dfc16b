SELECT DISTINCT l.line, l.department, p.mrp_controller, p.mat_description
FROM (
    SELECT mrp_controller, mat_description FROM open_orders
    UNION
    SELECT mrp_controller, mat_description FROM safety_stock
) AS p
JOIN (SELECT *, unnest(prefixes) AS prefix FROM production_lines) AS l
    ON list_contains(l.controllers, p.mrp_controller) AND starts_with(p.mat_description, l.prefix)
