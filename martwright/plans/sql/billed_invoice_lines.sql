-- The invoice lines that are in force and bill something.
-- uses: current_invoices
SELECT line.*
FROM (SELECT unnest(invoice_lines) AS line FROM current_invoices)
WHERE line.current_active = 1
  AND line.state = 'ACTIVE'
  AND line.type IN ('TAX_INVOICE', 'BILL_OF_SUPPLY')
