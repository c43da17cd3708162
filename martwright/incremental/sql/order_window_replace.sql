-- uses: fresh_order_rows, orders_booked_on
SELECT * FROM fresh_order_rows WHERE order_date >= DATE '2020-08-05'
UNION ALL
SELECT order_id, local_at::DATE, order_status, seller_id, total_order_sp_paise, seen_on
FROM orders_booked_on
WHERE seen_on = DATE '2020-10-01' AND local_at < DATE '2020-08-05'
