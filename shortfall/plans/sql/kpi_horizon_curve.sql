-- builds on: supplied_needs, working_day_cutoffs
SELECT
    snapshot_date, line, horizon, cutoff_date,
    floor(sum(greatest(
        0,
        coalesce(list_sum([part.quantity FOR part IN schedule IF part.due <= cutoff_date]), 0)
            - stock_quantity - transit_quantity
    )))::BIGINT AS orders_level
FROM (FROM working_day_cutoffs, production_lines WHERE horizon <= 20)
LEFT JOIN supplied_needs USING (snapshot_date, line)
GROUP BY snapshot_date, line, horizon, cutoff_date
