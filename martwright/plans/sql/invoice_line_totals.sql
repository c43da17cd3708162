-- uses: billed_invoice_lines
WITH parsed AS (
    SELECT try_cast(try_cast(metadata AS JSON) ->> 'metadata' AS JSON) ->> 'orderLineId'
               AS order_line_id,
           try_cast(qty_details AS JSON) ->> 'qty' AS qty,
           total_line_price_in_paise AS price
    FROM billed_invoice_lines
)
SELECT order_line_id,
       count(*) AS invoice_line_count,
       sum(price) / 100 AS amount,
       sum(try_cast(qty AS DOUBLE)) FILTER (regexp_full_match(qty, '[-+.0-9eE]+')) AS quantity
FROM parsed
WHERE order_line_id IS NOT NULL
GROUP BY ALL
