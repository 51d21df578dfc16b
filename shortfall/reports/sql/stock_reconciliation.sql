WITH reported AS (
    SELECT mat_number, plant, first(stock_quantity ORDER BY source_row) AS reported_quantity
    FROM safety_stock
    WHERE mat_number IS NOT NULL AND plant IS NOT NULL AND stock_quantity IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(stock_quantity), 0)::DECIMAL(28, 3)
        FROM stock
        WHERE stock.mat_number = reported.mat_number
            AND stock.delivery_plant = reported.plant
            AND customer_order_number IS NULL
            AND snapshot_date = (SELECT max(snapshot_date) FROM stock)
    ) AS warehouse_quantity
    FROM reported
)
SELECT *, (reported_quantity - warehouse_quantity)::DECIMAL(28, 3) AS difference
FROM compared
WHERE reported_quantity <> warehouse_quantity
