-- uses: trade_legs
SELECT a.seller_id AS org_a, b.seller_id AS org_b, c.seller_id AS org_c,
       a.orders + b.orders + c.orders AS order_count,
       least(a.amount_paise, b.amount_paise, c.amount_paise) AS round_paise
FROM trade_legs a
JOIN trade_legs b ON b.seller_id = a.buyer_id
JOIN trade_legs c ON c.seller_id = b.buyer_id AND c.buyer_id = a.seller_id
WHERE a.seller_id < least(b.seller_id, c.seller_id)
