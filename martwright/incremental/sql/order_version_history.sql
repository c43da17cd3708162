WITH marked AS (
    SELECT *, facts IS DISTINCT FROM lag(facts) OVER (PARTITION BY order_id ORDER BY updated_at)
        AS opens
    FROM (
        SELECT DISTINCT order_id, updated_at, order_status, total_order_sp_paise,
               json_array(order_status, total_order_sp_paise) AS facts
        FROM seller_orders
    )
),
periods AS (
    SELECT order_id, period_no, order_status, total_order_sp_paise,
           min(updated_at) AS valid_from, count(*) AS versions
    FROM (
        SELECT *, (count_if(opens) OVER (PARTITION BY order_id ORDER BY updated_at))::INTEGER
            AS period_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY order_id ORDER BY period_no) AS valid_to
FROM periods
