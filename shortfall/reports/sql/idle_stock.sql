-- builds on: unreserved_stock
WITH levels AS (
    SELECT mat_number, delivery_plant, snapshot_date, coalesce(sum(stock_quantity), 0) AS level
    FROM (
        FROM (SELECT DISTINCT snapshot_date FROM stock),
            (SELECT DISTINCT mat_number, delivery_plant FROM unreserved_stock)
    )
    LEFT JOIN unreserved_stock USING (mat_number, delivery_plant, snapshot_date)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(level) OVER (PARTITION BY mat_number, delivery_plant ORDER BY snapshot_date)
        AS earlier
    FROM levels
)
SELECT
    mat_number, delivery_plant,
    last(level ORDER BY snapshot_date)::DECIMAL(28, 3) AS stock_quantity,
    max(snapshot_date) FILTER (level IS DISTINCT FROM earlier) AS unchanged_since,
    (SELECT max(o.snapshot_date) FROM open_orders AS o WHERE o.mat_number = steps.mat_number)
        AS last_ordered
FROM steps
GROUP BY mat_number, delivery_plant
HAVING stock_quantity > 0 AND count(*) FILTER (level < earlier) = 0
