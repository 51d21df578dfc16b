SELECT DISTINCT *
FROM po_assignments
WHERE purchase_order_number IN (
    SELECT purchase_order_number FROM in_transit WHERE special_stock_indicator = 'E'
)
