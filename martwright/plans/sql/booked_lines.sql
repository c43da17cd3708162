-- Current lines of booked orders, with the order's columns.
-- uses: booked_orders, current_lines
SELECT line.*, booked.*
FROM current_lines line
JOIN booked_orders booked ON booked.order_id = line.seller_order_id
