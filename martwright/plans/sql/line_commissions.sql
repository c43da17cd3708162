-- uses: booked_lines, commission_lines_exploded
WITH paired AS (
    SELECT line.order_id, line.order_line_id, own, whole,
           if(whole.commission_id IS NULL, own, whole) AS charge,
           if(whole.seller_charges_invoice_id IS NULL, own, whole) AS billed
    FROM booked_lines line
    LEFT JOIN commission_lines_exploded own ON own.order_line_id = line.order_line_id
    LEFT JOIN (FROM commission_lines_exploded WHERE order_line_id IS NULL) whole
        ON whole.order_id = line.order_id
)
SELECT order_id, order_line_id,
       charge.receivable_id,
       billed.seller_charges_invoice_id,
       billed.seller_charges_invoice_ref_id,
       ifnull(whole.goods_invoice_id, own.goods_invoice_id) AS goods_invoice_id,
       ifnull(whole.goods_invoice_ref_id, own.goods_invoice_ref_id) AS goods_invoice_ref_id,
       charge.invoice_amount_paise AS order_level_invoice,
       charge.invoiced_amount_in_paise AS line_level_invoice,
       charge.entity_type AS rate_type,
       charge.rate, charge.commission_line_status,
       charge.commission_paise, charge.commission_tax_paise, charge.total_commission_paise
FROM paired
