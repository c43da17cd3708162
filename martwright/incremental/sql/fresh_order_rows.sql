-- The order table as a full rebuild would make it.
-- uses: booked_orders
SELECT order_id, local_at::DATE AS order_date, order_status, seller_id, total_order_sp_paise,
       DATE '2021-02-01' AS refreshed_on
FROM booked_orders
