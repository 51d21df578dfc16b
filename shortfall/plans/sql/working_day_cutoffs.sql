-- builds on: order_calendar
-- Walks the calendar day by day.
SELECT
    snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY ahead)::INT AS horizon,
    snapshot_date + ahead::INT AS cutoff_date
FROM order_calendar, range(1, 60) AS days(ahead)
WHERE isodow(snapshot_date + ahead::INT) <= 5
UNION ALL
SELECT snapshot_date, 0, snapshot_date + 1 FROM order_calendar
