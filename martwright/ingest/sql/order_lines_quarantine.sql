SELECT order_line_id, updated_at, reasons, count(*) AS copies
FROM (
    SELECT *, concat_ws(',',
        if(listing_id IS NULL OR units IS NULL
           OR per_unit_sp_paise IS NULL OR order_line_sp_paise IS NULL, 'missing_value', NULL),
        if(units <= 0, 'bad_units', NULL),
        if(order_line_sp_paise <> units::HUGEINT * per_unit_sp_paise, 'amount_mismatch', NULL),
        if(NOT json_valid(properties) OR json_type(try_cast(properties AS JSON)) <> 'OBJECT',
           'broken_json', NULL),
        if(seller_order_id NOT IN (SELECT order_id FROM seller_orders), 'unknown_order', NULL),
        if(listing_id IS NOT NULL AND listing_id NOT IN (SELECT listing_id FROM listings),
           'unknown_listing', NULL)) AS reasons
    FROM order_lines
)
WHERE reasons <> ''
GROUP BY ALL
