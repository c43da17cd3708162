-- uses: booked_orders, sheet_entries
SELECT order_id,
       (SELECT value1 FROM sheet_entries
        WHERE sheet = 'buyer_tag' AND key1 = buyer_id) AS buyer_tag,
       (SELECT value1 FROM sheet_entries
        WHERE sheet = 'seller_tag' AND key1 = seller_id) AS seller_tag,
       (SELECT value1 FROM sheet_entries WHERE sheet = 'dts' AND key1 = order_id) AS dts_tag,
       ifnull(
           (SELECT value1 FROM sheet_entries
            WHERE sheet = 'cohort' AND key1 = buyer_id AND contains(value1, 'cohort')),
           (SELECT value1 FROM sheet_entries
            WHERE sheet = 'order_tag' AND key1 = order_id)) AS order_tag,
       (SELECT value2 FROM sheet_entries
        WHERE sheet = 'seller_tag' AND key1 = seller_id
          AND value2 = 'Distribution') AS distribution,
       (SELECT DISTINCT 'PREPAYMENT' FROM state_transitions
        WHERE entity_id = order_id AND new_state = 'SELLER_ORDER_PAYMENT_OPEN') AS prepayment_tag,
       if(len(token_expectations) > 0, 'YES', 'NO') AS token_taken
FROM booked_orders
