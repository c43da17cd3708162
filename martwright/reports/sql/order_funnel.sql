-- uses: current_orders
SELECT strftime(current_orders.created_at + INTERVAL 330 MINUTE, '%Y-%m') AS order_month,
       upper(try_cast(extra_data AS JSON) ->> 'selected_payment_method') AS payment_mode,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (stage >= 1) AS placed,
       count(DISTINCT order_id) FILTER (stage >= 2) AS ready,
       count(DISTINCT order_id) FILTER (stage >= 3) AS shipped,
       count(DISTINCT order_id) FILTER (stage >= 4) AS delivered
FROM current_orders
LEFT JOIN state_transitions ON entity_id = order_id
LEFT JOIN (VALUES ('SELLER_ORDER_PLACED', 1),
                  ('SELLER_ORDER_RTS', 2),
                  ('SELLER_ORDER_SHIPPED', 3),
                  ('SELLER_ORDER_DELIVERED', 4)) stages (new_state, stage) USING (new_state)
GROUP BY ALL
