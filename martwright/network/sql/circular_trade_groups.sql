-- uses: trade_legs
WITH RECURSIVE reach (origin, destination) AS (
    SELECT seller_id, buyer_id FROM trade_legs
    UNION
    SELECT origin, buyer_id FROM reach JOIN trade_legs ON seller_id = destination
),
mutual (org_id, partner) AS (
    SELECT origin, destination FROM reach INTERSECT SELECT destination, origin FROM reach
)
SELECT org_id,
       min(partner) AS group_id,
       count(*) AS group_size,
       sum(amount_paise)::BIGINT AS sold_inside_paise
FROM mutual
LEFT JOIN trade_legs ON seller_id = org_id AND buyer_id = partner
GROUP BY org_id
