WITH RECURSIVE links AS (
    SELECT DISTINCT purchase_order_number, customer_order_number
    FROM po_assignments
    WHERE purchase_order_number <> '' AND customer_order_number <> ''
), reachable AS (
    SELECT customer_order_number, customer_order_number AS origin FROM links
    UNION
    SELECT far.customer_order_number, origin
    FROM reachable
    JOIN links AS near USING (customer_order_number)
    JOIN links AS far USING (purchase_order_number)
    WHERE origin < far.customer_order_number
), members AS (
    SELECT customer_order_number, min(origin) AS cluster_id FROM reachable GROUP BY ALL
)
SELECT DISTINCT
    customer_order_number, cluster_id,
    count(DISTINCT customer_order_number) OVER (PARTITION BY cluster_id) AS cluster_orders,
    count(DISTINCT purchase_order_number) OVER (PARTITION BY cluster_id) AS cluster_purchase_orders
FROM members
JOIN links USING (customer_order_number)
