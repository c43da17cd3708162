-- uses: booked_orders, order_line_totals, billed_invoice_lines
SELECT order_id,
       total_order_sp_paise AS header_paise,
       ifnull(lines_total, 0)::BIGINT AS lines_paise,
       ifnull(tax_total, 0)::BIGINT AS tax_paise,
       invoiced_paise,
       CASE WHEN header_paise IS DISTINCT FROM lines_paise THEN 'header_mismatch'
            WHEN invoiced_paise IS NULL THEN 'not_invoiced'
            WHEN invoiced_paise < lines_paise + tax_paise THEN 'under_invoiced'
            WHEN invoiced_paise > lines_paise + tax_paise THEN 'over_invoiced'
            ELSE 'matched'
       END AS verdict
FROM booked_orders
LEFT JOIN order_line_totals USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(ifnull(total_line_price_in_paise, 0))::BIGINT AS invoiced_paise
    FROM billed_invoice_lines
    GROUP BY ALL
) USING (order_id)
