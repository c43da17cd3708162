-- uses: booked_orders, order_line_totals, order_addresses
SELECT local_month AS order_month,
       shipfrom_state AS from_state,
       shipto_state AS to_state,
       CASE shipfrom_state = shipto_state
           WHEN true THEN 'intrastate' WHEN false THEN 'interstate' ELSE 'unknown'
       END AS supply_type,
       count(*) AS order_count,
       sum(ifnull(lines_total, 0))::BIGINT AS taxable_paise,
       sum(ifnull(tax_total, 0))::BIGINT AS tax_paise
FROM booked_orders
JOIN order_line_totals USING (order_id)
LEFT JOIN order_addresses USING (order_id)
WHERE order_status = 'SELLER_ORDER_DELIVERED'
GROUP BY ALL
