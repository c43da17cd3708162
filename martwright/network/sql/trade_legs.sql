-- Orders and value from each seller to each other account.
-- uses: booked_orders
SELECT seller_id, buyer_id,
       count(*) AS orders, sum(ifnull(total_order_sp_paise, 0))::BIGINT AS amount_paise
FROM booked_orders
WHERE seller_id <> buyer_id
GROUP BY ALL
