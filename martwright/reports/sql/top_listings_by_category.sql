-- uses: booked_lines
WITH sales AS (
    SELECT local_month AS order_month, category, listing_id,
           sum(ifnull(order_line_sp_paise, 0))::BIGINT AS amount_paise,
           count(DISTINCT buyer_id) AS buyers
    FROM booked_lines
    JOIN listings USING (listing_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (row_number() OVER (chart ORDER BY amount_paise DESC, listing_id))::INTEGER AS place,
       amount_paise / nullif(sum(amount_paise) OVER chart, 0) AS category_share
FROM sales
WINDOW chart AS (PARTITION BY order_month, category)
QUALIFY place <= 10
