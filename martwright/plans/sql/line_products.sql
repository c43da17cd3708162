-- uses: booked_lines, sheet_entries
SELECT order_line_id,
       line.listing_id,
       sales_unit_id AS sku_id,
       title AS listing_title,
       tax_details AS tax,
       vertical,
       sub_category,
       ifnull(listings.category, value1) AS category,
       if(listings.category IS NULL, value2, listings.business_unit) AS business_unit,
       brand, model_name, vertical_spec, ideal_for,
       listings.created_at AS listing_created_at,
       unit_price AS listing_unit_price,
       unit_price_wth_tax AS listing_unit_price_tax,
       business_group, business_type
FROM booked_lines line
LEFT JOIN listings USING (listing_id)
LEFT JOIN sheet_entries ON sheet = 'seller_category' AND key1 = seller_id
