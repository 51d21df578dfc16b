SELECT
    * EXCLUDE (orders_quantity, dispatch_date_original, number),
    orders_quantity AS quantity_text,
    dispatch_date_original AS date_text,
    CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        THEN TRY_CAST(number AS DECIMAL(18, 3))
    END AS orders_quantity,
    CASE
        WHEN dispatch_date_original LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(dispatch_date_original, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(dispatch_date_original, '%Y-%m-%d')
        WHEN regexp_full_match(dispatch_date_original, '[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}')
            THEN try_strptime(dispatch_date_original, ['%d.%m.%Y', '%d/%m/%Y', '%d-%m-%Y'])
    END::DATE AS dispatch_date_original
FROM (
    SELECT *, trim(
        replace(replace(orders_quantity, '.', ''), ',', '.'),
        ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
    ) AS number
    FROM open_orders
)
