-- uses: booked_orders
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT buyer_id, min(local_month) AS cohort_month, min(local_at) AS first_at
        FROM booked_orders
        GROUP BY ALL
    )
)
SELECT cohort_month,
       date_diff('month', first_at, local_at)::INTEGER AS months_since,
       cohort_size,
       count(DISTINCT buyer_id) AS active_buyers,
       active_buyers / cohort_size AS retention,
       sum(ifnull(total_order_sp_paise, 0))::BIGINT AS amount_paise
FROM booked_orders
JOIN members USING (buyer_id)
GROUP BY 1, 2, 3
