-- builds on: kpi_history, unroutable_orders
SELECT * FROM kpi_history WHERE run_date NOT IN (SELECT snapshot_date FROM unroutable_orders)
