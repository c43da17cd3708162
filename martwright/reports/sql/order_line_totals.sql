-- The value and the active tax of each booked order's lines.
-- uses: booked_lines
SELECT order_id,
       sum(order_line_sp_paise) AS lines_total,
       sum(list_sum([tax.tax_amount_paise FOR tax IN tax_lines IF tax.current_active = 1]))
           AS tax_total
FROM booked_lines
GROUP BY order_id
