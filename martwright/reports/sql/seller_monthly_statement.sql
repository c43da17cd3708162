-- uses: current_invoices
WITH entries AS (
    SELECT if(invoice_type = 'LOGISTIC_SERVICE', buyer_org_id, seller_org_id) AS seller_id,
           created_at, invoice_type AS kind, amount_in_paisa AS paise
    FROM current_invoices
    WHERE invoice_type IN ('GOODS', 'CREDIT_NOTE', 'LOGISTIC_SERVICE')
    UNION ALL
    SELECT seller_org_id, epoch_ms(created_at), 'COMMISSION',
           unnest(order_commission_lines).total_commission_paise
    FROM order_commissions
)
SELECT seller_id,
       strftime(created_at + INTERVAL 330 MINUTE, '%Y-%m') AS statement_month,
       count(*) AS entries,
       ifnull(sum(paise) FILTER (kind = 'GOODS'), 0)::BIGINT AS goods_paise,
       ifnull(sum(paise) FILTER (kind = 'CREDIT_NOTE'), 0)::BIGINT AS credit_paise,
       ifnull(sum(paise) FILTER (kind = 'LOGISTIC_SERVICE'), 0)::BIGINT AS freight_paise,
       ifnull(sum(paise) FILTER (kind = 'COMMISSION'), 0)::BIGINT AS commission_paise,
       goods_paise - credit_paise - freight_paise - commission_paise AS net_paise
FROM entries
WHERE seller_id IN (SELECT seller_id FROM seller_orders)
GROUP BY seller_id, statement_month
