-- builds on: order_level_kpis, consolidated_requirements
SELECT
    snapshot_date, line,
    orders_level_all, consolidated_all, orders_level_all - consolidated_all AS difference_all,
    orders_level_gr_c, consolidated_gr_c, orders_level_gr_c - consolidated_gr_c AS difference_gr_c
FROM (
    SELECT
        snapshot_date, line, orders_level_all, orders_level_gr_c,
        floor(coalesce(sum(to_be_produced_all), 0))::BIGINT AS consolidated_all,
        floor(coalesce(sum(to_be_produced_gr_c), 0))::BIGINT AS consolidated_gr_c
    FROM order_level_kpis
    LEFT JOIN consolidated_requirements USING (snapshot_date, line)
    GROUP BY ALL
)
