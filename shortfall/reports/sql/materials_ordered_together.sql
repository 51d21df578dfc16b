WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY mat_number) AS holders
    FROM (SELECT DISTINCT customer_order_number, mat_number FROM open_orders)
    WHERE customer_order_number IS NOT NULL AND mat_number IS NOT NULL
)
SELECT
    a.mat_number AS mat_a, b.mat_number AS mat_b,
    count(*) AS orders_both, a.holders AS orders_a, b.holders AS orders_b,
    count(*) * (SELECT count(DISTINCT customer_order_number) FROM entries)
        / (a.holders * b.holders) AS lift
FROM entries AS a
JOIN entries AS b USING (customer_order_number)
WHERE a.mat_number < b.mat_number
GROUP BY a.mat_number, b.mat_number, a.holders, b.holders
HAVING count(*) >= 3
