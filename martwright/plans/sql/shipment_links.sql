-- Each link from a current shipment to an invoice, active or not.
-- uses: current_shipments
SELECT shipment_group_id, shipment_status, awb_number,
       link.invoice_id, link.current_active AS link_active
FROM (SELECT *, unnest(invoice_links) AS link FROM current_shipments)
