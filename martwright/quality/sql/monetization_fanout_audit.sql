-- uses: monetization_rebuild, line_mart_rebuild
WITH finance AS (
    SELECT order_id,
           max(total_lines) AS mart_rows,
           count(*) AS finance_rows,
           sum(ifnull(total_line_amount, 0)::DECIMAL(18, 2))::DOUBLE AS finance_gmv
    FROM monetization_rebuild
    GROUP BY ALL
),
mart AS (
    SELECT order_id, sum(ifnull(total_line_amount, 0)::DECIMAL(18, 2))::DOUBLE AS mart_gmv
    FROM line_mart_rebuild
    WHERE include IS NULL
    GROUP BY ALL
),
invoiced AS (
    SELECT order_id, count(*) AS elements
    FROM (SELECT unnest(invoice_lines).order_id AS order_id FROM (SELECT DISTINCT * FROM invoices))
    GROUP BY ALL
)
SELECT * EXCLUDE (elements),
       ifnull(elements, 0) AS invoice_line_count,
       finance_rows * ifnull(elements, 1) AS multiplied_rows
FROM finance
JOIN mart USING (order_id)
LEFT JOIN invoiced USING (order_id)
