-- uses: booked_lines, line_promotions
SELECT seller_id, ad_group_id,
       count(*) AS line_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT buyer_id) AS buyers,
       count(DISTINCT buyer_id) FILTER (ordered_at = first_at) AS first_time_buyers,
       sum(ifnull(order_line_sp_paise, 0))::BIGINT AS amount_paise
FROM (
    SELECT *, min(ordered_at) OVER (PARTITION BY buyer_id, seller_id) AS first_at FROM booked_lines
)
JOIN line_promotions USING (order_line_id)
WHERE is_promoted = 1
GROUP BY ALL
