SELECT
    source_row, pulled_at, table_name,
    CASE WHEN table_name IN ('order_items', 'order_requirements') THEN fields[1]
        WHEN table_name = 'po_assignments' THEN fields[3] END AS customer_order_number,
    CASE WHEN table_name IN ('order_items', 'order_requirements') THEN fields[2]
        WHEN table_name = 'po_assignments' THEN fields[4] END AS customer_order_position,
    CASE table_name WHEN 'order_items' THEN fields[3] END AS delivery_plant,
    CASE table_name WHEN 'order_items' THEN fields[4] WHEN 'order_requirements' THEN fields[3] END
        AS special_stock_indicator,
    CASE table_name WHEN 'po_assignments' THEN fields[1] END AS purchase_order_number,
    CASE table_name WHEN 'po_assignments' THEN fields[2] END AS purchase_order_position
FROM (
    SELECT *, [
        regexp_replace(field, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR field IN string_split(coalesce(raw_record, '') || '§§§', '§')
    ] AS fields
    FROM erp_records
)
