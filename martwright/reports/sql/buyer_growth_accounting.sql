-- uses: booked_orders
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', min(local_at)), max(local_at),
                                  INTERVAL 1 MONTH)) AS first_day
    FROM booked_orders
),
standing AS (
    SELECT strftime(first_day, '%Y-%m') AS order_month,
           list_contains(seen, order_month) AS active,
           list_contains(seen, strftime(first_day - INTERVAL 1 MONTH, '%Y-%m')) AS was_active,
           list_min(seen) = order_month AS is_first
    FROM calendar
    JOIN (SELECT list(DISTINCT local_month) AS seen FROM booked_orders GROUP BY buyer_id)
        ON list_min(seen) <= strftime(first_day, '%Y-%m')
)
SELECT order_month,
       count(*) FILTER (active) AS active_buyers,
       count(*) FILTER (is_first) AS new_buyers,
       count(*) FILTER (active AND was_active) AS retained_buyers,
       count(*) FILTER (active AND NOT was_active AND NOT is_first) AS returning_buyers,
       count(*) FILTER (was_active AND NOT active) AS lost_buyers
FROM standing
GROUP BY ALL
