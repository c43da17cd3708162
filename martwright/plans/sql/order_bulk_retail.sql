-- uses: line_amounts
SELECT order_id,
       count(*) AS mart_rows,
       sum(total_line_amount::DECIMAL(18, 2))::DOUBLE AS gmv,
       if(gmv > 200000, 'Bulk', 'Retail') AS bulk_retail
FROM line_amounts
GROUP BY order_id
