-- builds on: order_level_kpis, net_requirements, unroutable_orders
SELECT
    snapshot_date AS run_date, department, line,
    (
        SELECT count(*)
        FROM net_requirements AS n
        WHERE n.snapshot_date = k.snapshot_date AND n.line = k.line
    ) AS netting_rows,
    k.* EXCLUDE (snapshot_date, department, line),
    snapshot_date NOT IN (SELECT snapshot_date FROM unroutable_orders) AS published
FROM order_level_kpis AS k
WHERE snapshot_date = (SELECT max(snapshot_date) FROM open_orders)
