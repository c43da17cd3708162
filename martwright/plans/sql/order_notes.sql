-- uses: booked_orders
SELECT order_id,
       doc ->> 'selected_payment_method' AS payment_mode,
       regexp_replace(doc ->> 'cancel_reason', '[\r\t\n]', '', 'g') AS cancel_reason,
       regexp_replace(doc ->> 'buyer_remarks', '[\r\t\n]', '', 'g') AS buyer_remarks
FROM (SELECT order_id, try_cast(extra_data AS JSON) AS doc FROM booked_orders)
