-- uses: order_window_replace, fresh_order_rows
SELECT strftime(order_date, '%Y-%m') AS order_month,
       count(*) FILTER (in_table AND in_truth AND alike) AS same_orders,
       count(*) FILTER (in_table AND in_truth AND NOT alike) AS changed_orders,
       count(*) FILTER (NOT in_truth) AS extra_orders,
       count(*) FILTER (NOT in_table) AS missing_orders,
       sum(difference)::BIGINT AS drift_paise
FROM (
    SELECT order_date,
           shown.refreshed_on IS NOT NULL AS in_table,
           truth.refreshed_on IS NOT NULL AS in_truth,
           shown.order_status IS NOT DISTINCT FROM truth.order_status
               AND shown.total_order_sp_paise IS NOT DISTINCT FROM truth.total_order_sp_paise
               AS alike,
           ifnull(shown.total_order_sp_paise, 0) - ifnull(truth.total_order_sp_paise, 0)
               AS difference
    FROM order_window_replace shown
    FULL JOIN fresh_order_rows truth USING (order_id, order_date)
)
GROUP BY ALL
