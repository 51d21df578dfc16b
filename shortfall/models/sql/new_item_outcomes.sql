-- builds on: prepare_open_orders
WITH daily AS (
    SELECT
        customer_order_number, customer_order_position, snapshot_date,
        min(dispatch_date_original) AS requested
    FROM prepare_open_orders
    WHERE dispatch_date_original IS NOT NULL
    GROUP BY ALL
), firsts AS (
    SELECT
        customer_order_number, customer_order_position,
        min(snapshot_date) AS first_seen,
        arg_min(requested, snapshot_date) AS first_requested
    FROM daily
    GROUP BY ALL
)
SELECT
    customer_order_number, customer_order_position, first_seen,
    CASE WHEN first_seen + 7 <= (SELECT max(snapshot_date) FROM open_orders)
        THEN bool_or(snapshot_date <= first_seen + 7 AND requested > first_requested)
    END AS postponed
FROM firsts
JOIN daily USING (customer_order_number, customer_order_position)
WHERE first_seen > DATE '2026-06-15'
GROUP BY customer_order_number, customer_order_position, first_seen
