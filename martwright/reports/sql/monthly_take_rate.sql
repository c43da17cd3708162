-- uses: booked_orders, commission_lines_exploded
SELECT *, commission_paise / nullif(amount_paise, 0) AS take_rate
FROM (
    SELECT seller_id,
           local_month AS order_month,
           count(*) AS order_count,
           count(*) - count(charges) AS uncharged_orders,
           sum(ifnull(total_order_sp_paise, 0))::BIGINT AS amount_paise,
           sum(ifnull(charged, 0))::BIGINT AS commission_paise
    FROM booked_orders
    LEFT JOIN (
        SELECT order_id, count(*) AS charges, sum(commission_paise) AS charged
        FROM commission_lines_exploded
        GROUP BY ALL
    ) USING (order_id)
    WHERE order_status = 'SELLER_ORDER_DELIVERED'
    GROUP BY ALL
)
