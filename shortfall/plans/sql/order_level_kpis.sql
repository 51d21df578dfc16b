-- builds on: net_requirements, order_calendar
SELECT
    snapshot_date, department, line,
    floor(coalesce(sum(to_be_produced_all), 0))::BIGINT AS orders_level_all,
    floor(coalesce(sum(to_be_produced_gr_c), 0))::BIGINT AS orders_level_gr_c,
    floor(coalesce(sum(to_be_produced_gr_c_3_days), 0))::BIGINT AS orders_level_gr_c_3,
    floor(coalesce(sum(to_be_produced_gr_c_5_days), 0))::BIGINT AS orders_level_gr_c_5,
    floor(coalesce(sum(to_be_produced_gr_c_10_days), 0))::BIGINT AS orders_level_gr_c_10
FROM (FROM order_calendar, production_lines)
LEFT JOIN net_requirements USING (snapshot_date, line)
GROUP BY ALL
