WITH arrivals AS (
    SELECT snapshot_date, 'open_orders' AS feed FROM open_orders
    UNION ALL SELECT snapshot_date, 'stock' FROM stock
    UNION ALL SELECT snapshot_date, 'in_transit:' || export_site FROM in_transit
), span AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM arrivals
), days AS (
    SELECT snapshot_date FROM span WHERE isodow(snapshot_date) <= 5
    UNION SELECT snapshot_date FROM arrivals
), feeds AS (
    SELECT feed FROM arrivals
    UNION SELECT unnest(['open_orders', 'stock'])
    UNION SELECT 'in_transit:' || transit_site FROM departments
), counted AS (
    SELECT snapshot_date, feed, count(arrivals.feed) AS row_count
    FROM (FROM days, feeds)
    LEFT JOIN arrivals USING (snapshot_date, feed)
    GROUP BY ALL
)
SELECT
    *,
    row_count = 0 AS missing,
    (
        SELECT arg_max(e.row_count, e.snapshot_date)
        FROM counted AS e
        WHERE e.feed = c.feed AND e.snapshot_date < c.snapshot_date AND e.row_count > 0
    ) AS previous_count
FROM counted AS c
