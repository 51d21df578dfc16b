-- builds on: parse_open_orders
WITH daily AS (
    SELECT
        customer_order_number, customer_order_position, snapshot_date,
        min(dispatch_date_original) AS requested,
        min(mrp_controller) AS controller
    FROM parse_open_orders
    WHERE customer_order_number IS NOT NULL AND customer_order_position IS NOT NULL
        AND dispatch_date_original IS NOT NULL
    GROUP BY ALL
), timelines AS (
    SELECT
        first(controller ORDER BY snapshot_date) AS mrp_controller,
        list(requested ORDER BY snapshot_date) AS dates
    FROM daily
    GROUP BY customer_order_number, customer_order_position
), items AS (
    SELECT
        mrp_controller,
        len([n FOR n IN range(1, len(dates)) IF dates[n + 1] > dates[n]]) AS moves,
        dates[-1] - dates[1] AS slip
    FROM timelines
)
SELECT
    mrp_controller,
    count(*) AS item_count,
    count(*) FILTER (moves > 0) AS postponed_items,
    sum(moves)::BIGINT AS postponements,
    median(slip::DOUBLE) FILTER (moves > 0) AS median_slip_days,
    max(slip::INT) FILTER (moves > 0) AS max_slip_days
FROM items
GROUP BY ALL
