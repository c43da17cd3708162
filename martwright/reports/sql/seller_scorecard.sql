-- uses: booked_orders
SELECT seller_id,
       local_month AS order_month,
       count(*) AS order_count,
       count(*) FILTER (order_status = 'SELLER_ORDER_DELIVERED') AS delivered,
       count(*) FILTER (order_status = 'SELLER_ORDER_SELLER_CANCEL') AS seller_cancelled,
       count(*) FILTER (order_status = 'SELLER_ORDER_RTO') AS returned,
       count(*) FILTER (wait >= 0) AS ready_orders,
       count(*) FILTER (wait BETWEEN 0 AND 24) AS ready_in_24h,
       avg(wait) FILTER (wait >= 0) AS mean_ready_hours
FROM (
    SELECT *, date_diff('microsecond', ordered_at, (
        SELECT min(created_at) FROM state_transitions
        WHERE entity_id = order_id AND new_state = 'SELLER_ORDER_RTS')) / 3600e6 AS wait
    FROM booked_orders
)
GROUP BY ALL
