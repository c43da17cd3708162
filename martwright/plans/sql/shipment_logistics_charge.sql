-- uses: shipment_links
SELECT DISTINCT ON (shipment_group_id)
       shipment_group_id,
       buyer_org_id AS payer_org_id,
       sum(amount_in_paisa) / 100 AS logistics_amount
FROM shipment_links
JOIN (SELECT DISTINCT * FROM invoices WHERE invoice_type = 'LOGISTIC_SERVICE') USING (invoice_id)
GROUP BY shipment_group_id, buyer_org_id
ORDER BY shipment_group_id, logistics_amount DESC NULLS LAST, payer_org_id NULLS LAST
