-- uses: line_mart_rebuild, shipment_logistics_charge
SELECT DISTINCT order_line_id, shipment_group_id, shipment_status, first_shipped, delivered,
       payer_org_id, free_shipping
FROM line_mart_rebuild
LEFT JOIN shipment_logistics_charge USING (shipment_group_id)
