-- builds on: pooled_demand, general_pools
WITH balances AS (
    SELECT
        snapshot_date, line, mat_number, delivery_plant, dispatch_date, p.safety_stock,
        (stock_quantity + transit_quantity)::DECIMAL(28, 3) AS supply,
        stock_quantity + transit_quantity - sum(coalesce(d.orders_quantity, 0)) OVER (
            PARTITION BY snapshot_date, line, mat_number, delivery_plant ORDER BY dispatch_date
        ) AS balance
    FROM pooled_demand AS d
    JOIN general_pools AS p USING (snapshot_date, line, mat_number, delivery_plant)
    WHERE pool_number = 'general_stock_position' AND pool_position = pool_number
        AND dispatch_date IS NOT NULL
)
SELECT
    snapshot_date, line, mat_number, delivery_plant, supply, safety_stock,
    min(dispatch_date) FILTER (balance < safety_stock) AS below_safety_date,
    min(dispatch_date) FILTER (balance < 0) AS stockout_date,
    min(balance)::DECIMAL(28, 3) AS lowest_balance
FROM balances
GROUP BY ALL
