-- uses: state_spans
SELECT entity_id AS order_id,
       earliest['SELLER_ORDER_RTS'] AS rts,
       latest['SELLER_ORDER_HOLD'] AS order_hold_date,
       latest['SELLER_ORDER_EXPIRED'] AS order_expired_date,
       greatest(latest['SELLER_ORDER_BUYER_CANCEL'],
                latest['SELLER_ORDER_SELLER_CANCEL']) AS cancellation_time,
       left(cancellation_time, 10) AS cancelation_day
FROM (
    SELECT entity_id,
           map_from_entries(list((new_state, earliest))) AS earliest,
           map_from_entries(list((new_state, latest))) AS latest
    FROM state_spans
    WHERE starts_with(new_state, 'SELLER_ORDER_')
    GROUP BY entity_id
)
