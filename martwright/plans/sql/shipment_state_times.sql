-- uses: state_spans
SELECT entity_id AS shipment_group_id,
       earliest['SHIPMENT_IN_TRANSIT'] AS first_shipped,
       latest['SHIPMENT_IN_TRANSIT'] AS last_shipped,
       earliest['SHIPMENT_ATTEMPTED_UNDELIVERED'] AS first_attempt_undelivered,
       latest['SHIPMENT_ATTEMPTED_UNDELIVERED'] AS last_attempt_undelivered,
       earliest['SHIPMENT_RTO'] AS first_rto,
       latest['SHIPMENT_RTO'] AS last_rto,
       earliest['SHIPMENT_RTO_DELIVERED'] AS first_rto_delivered,
       latest['SHIPMENT_RTO_DELIVERED'] AS last_rto_delivered,
       latest['SHIPMENT_RTO_ABSORBED'] AS rto_absorbed,
       latest['SHIPMENT_RTO_TO_SELLER'] AS rto_to_seller,
       latest['SHIPMENT_DELIVERED'] AS delivered
FROM (
    SELECT entity_id,
           map_from_entries(list((new_state, earliest))) AS earliest,
           map_from_entries(list((new_state, latest))) AS latest
    FROM state_spans
    WHERE starts_with(new_state, 'SHIPMENT_')
    GROUP BY entity_id
)
