-- uses: orders_booked_on
SELECT *
FROM (
    SELECT strftime(local_at, '%Y-%m') AS order_month,
           seller_id,
           count(*) AS order_count,
           sum(ifnull(total_order_sp_paise, 0))::BIGINT AS amount_paise,
           seen_on AS closed_on
    FROM orders_booked_on
    WHERE local_at < date_trunc('month', seen_on)
    GROUP BY ALL
)
QUALIFY closed_on = min(closed_on) OVER (PARTITION BY order_month)
