WITH all_rows (table_name, id, updated_at, current_active) AS (
    SELECT 'seller_orders', order_id, updated_at, current_active FROM seller_orders
    UNION ALL SELECT 'order_lines', order_line_id, updated_at, current_active FROM order_lines
    UNION ALL SELECT 'fulfillments', fulfillment_id, updated_at, current_active FROM fulfillments
    UNION ALL SELECT 'invoices', invoice_id, updated_at, current_active FROM invoices
    UNION ALL
    SELECT 'shipment_groups', shipment_group_id, updated_at, current_active FROM shipment_groups
),
ids AS (
    SELECT table_name, id,
           count(*) AS copies,
           count(DISTINCT updated_at) AS versions,
           count(DISTINCT updated_at) FILTER (current_active = 1) AS active,
           max(updated_at) > max(updated_at) FILTER (current_active = 1) AS stale
    FROM all_rows
    GROUP BY ALL
)
SELECT table_name,
       ifnull(sum(copies), 0)::BIGINT AS row_count,
       ifnull(sum(copies - versions), 0)::BIGINT AS repeated_rows,
       count(id) AS id_count,
       count(*) FILTER (active = 0) AS deleted_ids,
       count(*) FILTER (active > 1) AS multi_active_ids,
       count(*) FILTER (stale) AS stale_active_ids,
       ifnull(max(versions), 0) AS max_versions
FROM unnest(['seller_orders', 'order_lines', 'fulfillments', 'shipment_groups', 'invoices'])
    audited (table_name)
LEFT JOIN ids USING (table_name)
GROUP BY table_name
