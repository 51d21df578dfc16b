-- builds on: allocate_supply_to_orders
SELECT
    snapshot_date, line, mat_number,
    CASE WHEN dispatch_date IS NOT NULL THEN greatest(dispatch_date, snapshot_date) END AS make_by,
    sum(open_quantity)::DECIMAL(28, 3) AS to_be_produced,
    coalesce(sum(open_quantity) FILTER (dispatch_date < snapshot_date), 0)::DECIMAL(28, 3)
        AS overdue_quantity
FROM allocate_supply_to_orders
GROUP BY 1, 2, 3, 4
HAVING to_be_produced > 0
