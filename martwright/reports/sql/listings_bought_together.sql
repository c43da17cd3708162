-- uses: booked_lines
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY listing_id) AS baskets
    FROM (SELECT DISTINCT order_id, listing_id FROM booked_lines WHERE listing_id IS NOT NULL)
),
pairs AS (
    SELECT a.listing_id AS listing_a, b.listing_id AS listing_b,
           count(*) AS together, a.baskets AS baskets_a, b.baskets AS baskets_b
    FROM contents a
    JOIN contents b ON a.order_id = b.order_id AND a.listing_id < b.listing_id
    GROUP BY ALL
)
SELECT *,
       together * (SELECT count(DISTINCT order_id) FROM contents) / (baskets_a * baskets_b) AS lift
FROM pairs
WHERE together >= 3
