-- uses: booked_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(local_at)::DATE, max(local_at)::DATE, INTERVAL 1 DAY))::DATE
        AS report_date
    FROM booked_orders
)
SELECT report_date,
       count(order_id) AS order_count,
       count(DISTINCT buyer_id) AS buyers,
       count(DISTINCT seller_id) AS sellers,
       sum(ifnull(total_order_sp_paise, 0))::BIGINT AS amount_paise
FROM calendar
LEFT JOIN booked_orders ON local_at::DATE BETWEEN report_date - 29 AND report_date
GROUP BY ALL
