-- uses: booked_orders, order_notes
SELECT *, order_count / sum(order_count) OVER (PARTITION BY cancelled_by) AS order_share
FROM (
    SELECT if(order_status = 'SELLER_ORDER_BUYER_CANCEL', 'buyer', 'seller') AS cancelled_by,
           ifnull(nullif(lower(trim(cancel_reason, ' ')), ''), 'unknown') AS reason,
           count(*) AS order_count,
           sum(ifnull(total_order_sp_paise, 0))::BIGINT AS amount_paise
    FROM booked_orders
    JOIN order_notes USING (order_id)
    WHERE order_status IN ('SELLER_ORDER_BUYER_CANCEL', 'SELLER_ORDER_SELLER_CANCEL')
    GROUP BY ALL
)
