-- builds on: typed_orders, first_order_items, route_lead_days
SELECT
    o.* EXCLUDE (quantity_text, date_text),
    s.production_site,
    i.delivery_plant,
    coalesce(nullif(i.special_stock_indicator, ''), 'general_stock') AS special_stock_indicator,
    s.production_site = i.delivery_plant OR EXISTS (
        FROM route_legs AS leg
        WHERE leg.production_site = s.production_site AND leg.delivery_plant = i.delivery_plant
    ) AS routable,
    o.dispatch_date_original - if(s.production_site = i.delivery_plant, 0, r.lead_days)
        AS dispatch_date
FROM typed_orders AS o
JOIN controller_sites AS s USING (mrp_controller)
JOIN first_order_items AS i USING (customer_order_number, customer_order_position)
LEFT JOIN route_lead_days AS r
    ON r.production_site = s.production_site
    AND r.delivery_plant = i.delivery_plant
    AND r.weekday = isodow(o.dispatch_date_original) - 1
WHERE o.mat_number IS NOT NULL
