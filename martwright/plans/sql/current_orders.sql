-- The newest active version of each order.
SELECT DISTINCT ON (order_id) *
FROM seller_orders
WHERE current_active = 1
ORDER BY order_id, updated_at DESC
