-- uses: booked_lines
WITH ranked AS (
    SELECT order_line_id, buyer_id, category,
           rank() OVER (PARTITION BY buyer_id ORDER BY ordered_at) = 1 AS in_first_order
    FROM booked_lines
    LEFT JOIN listings USING (listing_id)
)
SELECT order_line_id,
       if(bool_or(in_first_order) OVER (PARTITION BY buyer_id, category), 'Yes', 'NO')
           AS true_category_buyer
FROM ranked
