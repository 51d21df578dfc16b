-- builds on: net_requirements
SELECT
    snapshot_date,
    (4 - bit_count(grouping(department, line, delivery_plant, stock_class)))::INT AS depth,
    department, line, delivery_plant, stock_class,
    count(*) AS netting_rows,
    count(*) FILTER (to_be_produced_all > 0) AS short_rows,
    sum(to_be_produced_all)::DECIMAL(28, 3) AS to_be_produced_all,
    sum(to_be_produced_gr_c)::DECIMAL(28, 3) AS to_be_produced_gr_c
FROM (
    SELECT *, if(special_stock_indicator = 'general_stock', 'general', 'special') AS stock_class
    FROM net_requirements
    JOIN production_lines USING (line)
)
GROUP BY snapshot_date, ROLLUP (department, line, delivery_plant, stock_class)
