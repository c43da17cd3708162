SELECT order_id,
       (sum(total_order_sp_paise) FILTER (order_status = 'SELLER_ORDER_BUYER_CANCEL'))::BIGINT
           AS cancelled_paise
FROM seller_orders
GROUP BY order_id
HAVING cancelled_paise > 100000000
