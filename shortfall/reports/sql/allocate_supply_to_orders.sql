-- builds on: pooled_demand, consolidated_requirements
WITH items AS (
    SELECT
        snapshot_date, line, mat_number, delivery_plant, pool_number, pool_position,
        customer_order_number, customer_order_position, dispatch_date,
        sum(orders_quantity) AS wanted
    FROM pooled_demand
    WHERE orders_quantity > 0
    GROUP BY ALL
), served AS (
    SELECT items.*, greatest(0, least(wanted, supply - sum(wanted) OVER queue + wanted)) AS given
    FROM items
    JOIN (
        SELECT
            snapshot_date, line, mat_number, delivery_plant,
            customer_order_number AS pool_number, customer_order_position AS pool_position,
            greatest(0, stock_quantity + transit_quantity) AS supply
        FROM consolidated_requirements
    ) USING (snapshot_date, line, mat_number, delivery_plant, pool_number, pool_position)
    WINDOW queue AS (
        PARTITION BY snapshot_date, line, mat_number, delivery_plant, pool_number, pool_position
        ORDER BY dispatch_date NULLS LAST, customer_order_number, customer_order_position
    )
)
SELECT
    * EXCLUDE (pool_number, pool_position, wanted, given),
    wanted::DECIMAL(28, 3) AS orders_quantity,
    given::DECIMAL(28, 3) AS allocated_quantity,
    (wanted - given)::DECIMAL(28, 3) AS open_quantity
FROM served
