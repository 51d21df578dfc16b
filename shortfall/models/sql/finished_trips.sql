-- builds on: transit_dwell
SELECT export_site, purchase_order_number, purchase_order_position, first_seen, dwell_days
FROM transit_dwell
WHERE NOT still_open AND first_seen > DATE '2026-06-15'
