WITH summaries (table_name, row_count, last_change) AS (
    SELECT 'seller_orders', count(*), max(updated_at) FROM seller_orders
    UNION ALL SELECT 'order_lines', count(*), max(updated_at) FROM order_lines
    UNION ALL SELECT 'state_transitions', count(*), max(loaded_at) FROM state_transitions
    UNION ALL SELECT 'fulfillments', count(*), max(updated_at) FROM fulfillments
    UNION ALL SELECT 'shipment_groups', count(*), max(updated_at) FROM shipment_groups
    UNION ALL SELECT 'invoices', count(*), max(updated_at) FROM invoices
    UNION ALL SELECT 'order_commissions', count(*), epoch_ms(max(updated_at)) FROM order_commissions
    UNION ALL SELECT 'listings', count(*), epoch_ms(max(created_at)) FROM listings
    UNION ALL SELECT 'orgs', count(*), epoch_ms(max(created_at)) FROM orgs
    UNION ALL SELECT 'org_units', count(*), NULL FROM org_units
    UNION ALL SELECT 'org_prefs', count(*), max(created_at) FROM org_prefs
    UNION ALL SELECT 'mapping_sheets', count(*), NULL FROM mapping_sheets
)
SELECT *, date_diff('microsecond', last_change, TIMESTAMP '2021-02-01') / 3600e6 AS hours_behind
FROM summaries
