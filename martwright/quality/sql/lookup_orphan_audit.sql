WITH used (link, target, key) AS (
    SELECT 'line_order', 'order', seller_order_id FROM order_lines
    UNION ALL SELECT 'line_listing', 'listing', listing_id FROM order_lines
    UNION ALL SELECT 'order_buyer', 'org', buyer_id FROM seller_orders
    UNION ALL SELECT 'order_seller', 'org', seller_id FROM seller_orders
    UNION ALL SELECT 'head_office', 'unit', head_office_org_unit_ref FROM orgs
    UNION ALL SELECT 'ship_to', 'unit', shipto_address_id FROM fulfillments
    UNION ALL
    SELECT 'item_shipment', 'shipment', unnest(line_items).shipment_group_id FROM fulfillments
    UNION ALL
    SELECT 'shipment_invoice', 'invoice', unnest(invoice_links).invoice_id FROM shipment_groups
),
known (target, id) AS (
    SELECT 'order', order_id FROM seller_orders
    UNION SELECT 'listing', listing_id FROM listings
    UNION SELECT 'org', org_id FROM orgs
    UNION SELECT 'unit', org_unit_id FROM org_units
    UNION SELECT 'shipment', shipment_group_id FROM shipment_groups
    UNION SELECT 'invoice', invoice_id FROM invoices
)
SELECT link,
       count(used.target) AS checked,
       count(used.target) - count(key) AS null_keys,
       count(key) - count(id) AS orphans,
       count(DISTINCT key) - count(DISTINCT id) AS orphan_keys
FROM unnest(['line_order', 'line_listing', 'order_buyer', 'order_seller',
             'head_office', 'ship_to', 'item_shipment', 'shipment_invoice']) audited (link)
LEFT JOIN used USING (link)
LEFT JOIN known ON known.target = used.target AND id = key
GROUP BY link
