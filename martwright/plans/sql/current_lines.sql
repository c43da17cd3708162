-- The newest active version of each order line.
SELECT DISTINCT ON (order_line_id) *
FROM order_lines
WHERE current_active = 1
ORDER BY order_line_id, updated_at DESC
