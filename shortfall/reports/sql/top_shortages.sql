-- builds on: net_requirements
SELECT
    snapshot_date, line,
    row_number() OVER (line_day ORDER BY shortage DESC, mat_number)::INT AS shortage_rank,
    mat_number, shortage,
    shortage::DOUBLE / (sum(shortage) OVER line_day)::DOUBLE AS share
FROM (
    SELECT
        snapshot_date, line, mat_number, sum(to_be_produced_gr_c_5_days)::DECIMAL(28, 3) AS shortage
    FROM net_requirements
    GROUP BY ALL
)
WHERE shortage > 0
WINDOW line_day AS (PARTITION BY snapshot_date, line)
QUALIFY shortage_rank <= 10
