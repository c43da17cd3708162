-- Current orders past the basket stage, with their local time.
-- uses: current_orders
SELECT * EXCLUDE (created_at, updated_at, current_active),
       created_at AS ordered_at,
       created_at + INTERVAL 330 MINUTE AS local_at,
       strftime(local_at, '%Y-%m') AS local_month
FROM current_orders
WHERE order_status NOT IN ('SELLER_ORDER_DRAFT', 'SELLER_ORDER_RESERVED')
