-- builds on: order_level_kpis
SELECT snapshot_date AS run_date, * EXCLUDE (snapshot_date, department) FROM order_level_kpis
