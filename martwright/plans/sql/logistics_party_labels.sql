-- uses: booked_lines, line_latest_fulfillment, logistics_charge_dump, sheet_entries
SELECT order_line_id, log_billed_by, log_billed_to,
       ifnull(issuer.value1, log_billed_by) AS logistics_issued_by,
       coalesce(payer.value2,
                if(log_billed_to = seller_id, 'Seller', NULL),
                if(log_billed_to = buyer_id, 'Buyer', NULL),
                log_billed_to) AS logistics_billed_to
FROM booked_lines
JOIN line_latest_fulfillment USING (order_line_id)
JOIN logistics_charge_dump USING (shipment_group_id)
LEFT JOIN sheet_entries issuer ON issuer.sheet = 'billing_party' AND issuer.key1 = log_billed_by
LEFT JOIN sheet_entries payer ON payer.sheet = 'billing_party' AND payer.key1 = log_billed_to
