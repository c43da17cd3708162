-- uses: booked_lines
SELECT (4 - bit_count(grouping(local_month, business_unit, category, sub_category)))::INTEGER
           AS depth,
       local_month AS order_month, business_unit, category, sub_category,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT buyer_id) AS buyers,
       sum(ifnull(order_line_sp_paise, 0))::BIGINT AS amount_paise
FROM booked_lines
LEFT JOIN listings USING (listing_id)
GROUP BY ROLLUP (local_month, business_unit, category, sub_category)
HAVING count(*) > 0
