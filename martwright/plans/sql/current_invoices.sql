-- The newest active version of each invoice.
SELECT DISTINCT ON (invoice_id) *
FROM invoices
WHERE current_active = 1
ORDER BY invoice_id, updated_at DESC
