-- builds on: order_level_kpis
SELECT
    snapshot_date, department, line, orders_level_all, orders_level_gr_c_3,
    orders_level_all - lag(orders_level_all) OVER over_time AS change_all,
    orders_level_gr_c_3 - lag(orders_level_gr_c_3) OVER over_time AS change_gr_c_3,
    avg(orders_level_all) OVER (over_time RANGE INTERVAL 6 DAYS PRECEDING) AS week_average_all,
    rank() OVER (PARTITION BY snapshot_date, department ORDER BY orders_level_all DESC)::INT
        AS department_rank
FROM order_level_kpis
WINDOW over_time AS (PARTITION BY line ORDER BY snapshot_date)
