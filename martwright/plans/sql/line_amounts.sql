-- uses: booked_lines
WITH taxes AS (
    SELECT DISTINCT order_line_id, tax.tax_amount_paise AS tax_paise
    FROM (SELECT order_line_id, unnest(tax_lines) AS tax FROM booked_lines)
    WHERE tax.current_active = 1
)
SELECT order_id, order_line_id, order_status, order_type, order_line_status,
       units AS unit_qty,
       per_unit_sp_paise / 100 AS per_unit_price,
       order_line_sp_paise / 100 AS order_line_amount,
       tax_paise / 100 AS tax_line_amount,
       (order_line_sp_paise + ifnull(tax_paise, 0)) / 100 AS total_line_amount,
       if(order_line_status NOT IN ('SELLER_ORDER_LINE_DRAFT', 'SELLER_ORDER_LINE_RESERVED'),
          total_line_amount, 0) AS new_total_line_amount
FROM booked_lines
LEFT JOIN taxes USING (order_line_id)
