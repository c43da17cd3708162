-- uses: booked_orders
SELECT order_id, buyer_id,
       count(earlier_at) AS prior_orders,
       count(DISTINCT earlier_seller) AS prior_sellers,
       max(earlier_at) AS previous_order_at,
       count(*) FILTER (recent) AS orders_30d,
       ifnull(sum(earlier_paise) FILTER (recent), 0)::BIGINT AS amount_30d_paise
FROM (
    SELECT this.order_id, this.buyer_id,
           earlier.ordered_at AS earlier_at,
           earlier.seller_id AS earlier_seller,
           earlier.total_order_sp_paise AS earlier_paise,
           earlier.ordered_at > this.ordered_at - INTERVAL 30 DAY AS recent
    FROM booked_orders this
    LEFT JOIN booked_orders earlier
        ON earlier.buyer_id = this.buyer_id AND earlier.ordered_at < this.ordered_at
)
GROUP BY ALL
