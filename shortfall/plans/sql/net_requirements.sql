-- builds on: supplied_needs
SELECT
    snapshot_date, line, mat_number, delivery_plant, customer_order_number,
    customer_order_position, mat_description, special_stock_indicator,
    orders_quantity::DECIMAL(28, 3) AS orders_quantity,
    orders_quantity_3_days::DECIMAL(28, 3) AS orders_quantity_3_days,
    orders_quantity_5_days::DECIMAL(28, 3) AS orders_quantity_5_days,
    orders_quantity_10_days::DECIMAL(28, 3) AS orders_quantity_10_days,
    safety_stock::DECIMAL(28, 3) AS safety_stock,
    transit_quantity::DECIMAL(28, 3) AS transit_quantity,
    stock_quantity::DECIMAL(28, 3) AS stock_quantity,
    greatest(0, orders_quantity + safety_stock - supply)::DECIMAL(28, 3) AS to_be_produced_all,
    greatest(0, orders_quantity - supply)::DECIMAL(28, 3) AS to_be_produced_gr_c,
    greatest(0, orders_quantity_3_days - supply)::DECIMAL(28, 3) AS to_be_produced_gr_c_3_days,
    greatest(0, orders_quantity_5_days - supply)::DECIMAL(28, 3) AS to_be_produced_gr_c_5_days,
    greatest(0, orders_quantity_10_days - supply)::DECIMAL(28, 3) AS to_be_produced_gr_c_10_days
FROM (SELECT *, stock_quantity + transit_quantity AS supply FROM supplied_needs)
