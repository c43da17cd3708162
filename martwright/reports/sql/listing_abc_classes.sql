-- uses: booked_lines
WITH ranked AS (
    SELECT *,
           row_number() OVER best_first AS place,
           (sum(amount_paise) OVER best_first)::BIGINT AS cumulative_paise,
           sum(amount_paise) OVER () AS total
    FROM (
        SELECT listing_id, sum(order_line_sp_paise)::BIGINT AS amount_paise
        FROM booked_lines
        GROUP BY ALL
    )
    WHERE listing_id IS NOT NULL AND amount_paise > 0
    WINDOW best_first AS (ORDER BY amount_paise DESC, listing_id)
)
SELECT * EXCLUDE (total),
       cumulative_paise / total AS cumulative_share,
       CASE WHEN (cumulative_paise - amount_paise) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_paise - amount_paise) * 100 < total * 95 THEN 'B'
            ELSE 'C'
       END AS abc_class
FROM ranked
