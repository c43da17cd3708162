-- uses: shipment_links, current_invoices
SELECT DISTINCT ON (shipment_group_id)
       shipment_group_id, shipment_status, awb_number, invoice_id,
       invoice_ref_id AS seller_invoice_id,
       amount_in_paisa / 100 AS sg_amount,
       num_of_items,
       strftime(created_at + INTERVAL 330 MINUTE, '%Y-%m-%d %H:%M:%S') AS invoice_date
FROM shipment_links
JOIN current_invoices USING (invoice_id)
WHERE link_active = 1 AND invoice_type = 'GOODS'
ORDER BY shipment_group_id, amount_in_paisa DESC NULLS LAST, invoice_id DESC
