-- Each shipment that set off, with its transit time and all states it had.
SELECT entity_id AS shipment_group_id,
       min(created_at) FILTER (new_state = 'SHIPMENT_IN_TRANSIT') AS started_at,
       min(created_at) FILTER (new_state = 'SHIPMENT_DELIVERED') AS delivered_at,
       date_diff('microsecond', started_at, delivered_at) / 3600e6 AS transit_hours,
       list(new_state) AS states
FROM state_transitions
GROUP BY entity_id
HAVING started_at IS NOT NULL
