-- uses: trade_legs
WITH RECURSIVE traders AS (
    SELECT org_id, org_id NOT IN (SELECT buyer_id FROM trade_legs) AS idle, count(*) OVER () AS n
    FROM (SELECT DISTINCT unnest([buyer_id, seller_id]) AS org_id FROM trade_legs)
),
shares AS (
    SELECT buyer_id, seller_id, orders / sum(orders) OVER (PARTITION BY buyer_id) AS share
    FROM trade_legs
    UNION ALL
    SELECT org_id, org_id, 0 FROM traders
),
scores (step, org_id, score) AS (
    SELECT 0, org_id, 1 / n FROM traders
    UNION ALL
    SELECT step + 1, seller_id, 0.15 / n + 0.85 * (sum(score * share) + max(unspent) / n)
    FROM (
        SELECT *, sum(if(idle, score, 0)) OVER () AS unspent
        FROM scores
        JOIN traders USING (org_id)
    )
    JOIN shares ON buyer_id = org_id
    WHERE step < 20
    GROUP BY step, seller_id, n
)
SELECT org_id, score FROM scores WHERE step = 20
