-- builds on: kpi_history
SELECT
    run_date, line, orders_level_gr_c, orders_level_all, orders_level_gr_c_3, orders_level_gr_c_5,
    NULL::BIGINT AS orders_level_gr_c_20,
    NULL::VARCHAR AS remark
FROM (
    FROM kpi_history
    UNION ALL
    FROM kpi_history WHERE run_date = (SELECT max(snapshot_date) FROM open_orders)
)
