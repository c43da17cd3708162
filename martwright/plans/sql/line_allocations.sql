-- uses: line_mart_rebuild, invoice_line_totals
WITH counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY shipment_group_id) AS n,
           bool_or(invoice_line_count IS NOT NULL) OVER (PARTITION BY order_id) AS itemised
    FROM line_mart_rebuild
    LEFT JOIN invoice_line_totals USING (order_line_id)
)
SELECT order_line_id, tax_line_amount, shipment_group_id,
       sg_amount / n AS invoiced_value,
       if(itemised, ifnull(amount, 0), invoiced_value) AS invoice_amount,
       if(itemised, ifnull(quantity, 0), num_of_items / n) AS invoiced_qty,
       logistics_amount / n AS logistics_charge
FROM counted
