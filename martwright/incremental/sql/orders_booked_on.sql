-- The booked orders as they stood on the day of each of the two runs.
SELECT *, created_at + INTERVAL 330 MINUTE AS local_at
FROM (
    SELECT DISTINCT ON (seen_on, order_id) *
    FROM seller_orders
    JOIN (VALUES (DATE '2020-10-01'), (DATE '2021-02-01')) runs (seen_on) ON updated_at < seen_on
    ORDER BY seen_on, order_id, updated_at DESC
)
WHERE order_status NOT IN ('SELLER_ORDER_DRAFT', 'SELLER_ORDER_RESERVED')
