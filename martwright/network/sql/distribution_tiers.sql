-- uses: booked_orders, sheet_entries
WITH RECURSIVE steps AS (
    SELECT DISTINCT seller_id, buyer_id
    FROM booked_orders
    WHERE order_status = 'SELLER_ORDER_DELIVERED'
),
walks (org_id, tier, distributor_id) AS (
    SELECT key1, 0, key1
    FROM sheet_entries
    WHERE sheet = 'seller_tag' AND value2 = 'Distribution' AND key1 IN (SELECT seller_id FROM steps)
    UNION ALL
    SELECT buyer_id, tier + 1, min(distributor_id)
    FROM walks
    JOIN steps ON seller_id = org_id
    WHERE tier < (SELECT count(DISTINCT seller_id) FROM steps)
    GROUP BY ALL
)
SELECT DISTINCT ON (org_id) * FROM walks ORDER BY org_id, tier
