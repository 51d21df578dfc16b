SELECT
    to_timestamp(floor(epoch(pulled_at) / 3600) * 3600) AS hour_start,
    table_name,
    count(*) AS records,
    count(*) FILTER (fields IS NULL) AS empty_records,
    count(*) FILTER (fields < expected) AS short_records,
    count(*) FILTER (fields > expected) AS long_records
FROM (
    SELECT
        *,
        len(string_split(nullif(raw_record, ''), '§')) AS fields,
        CASE WHEN table_name = 'order_requirements' THEN 3
            WHEN table_name IN ('order_items', 'po_assignments') THEN 4 END AS expected
    FROM erp_records
)
GROUP BY ALL
