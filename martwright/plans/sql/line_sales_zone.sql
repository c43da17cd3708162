-- uses: booked_lines, order_parties, sheet_entries
SELECT order_line_id, category AS listing_category, buyer_state AS home_state, value1 AS zone
FROM booked_lines
JOIN order_parties USING (order_id)
LEFT JOIN listings USING (listing_id)
LEFT JOIN sheet_entries ON sheet = 'zone' AND key1 = category AND key2 = buyer_state
