WITH flat AS (
    SELECT * EXCLUDE (order_commission_lines)
             RENAME (status AS commission_line_status, delivery_timestamp AS delivery_time),
           unnest(order_commission_lines, max_depth := 2)
    FROM order_commissions
)
SELECT * EXCLUDE (goods_invoice_created_at, created_at, updated_at, delivery_time, entity),
       strftime(epoch_ms(COLUMNS('^(.*_at|delivery_time)$')) + INTERVAL 330 MINUTE, '%Y-%m-%d')
           AS '\1',
       entity.type AS entity_type
FROM flat
