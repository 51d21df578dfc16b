SELECT CASE WHEN place <= 250 THEN 1 WHEN place <= 500 THEN 2 ELSE 3 END AS page, * EXCLUDE (place)
FROM (SELECT *, row_number() OVER (ORDER BY source_row) AS place FROM order_items)
WHERE place <= 500 OR place > 600
