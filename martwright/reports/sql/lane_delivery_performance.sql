-- uses: shipment_journeys, unit_places
WITH plan AS (
    SELECT DISTINCT ON (shipment_group_id) *
    FROM (SELECT *, unnest(line_items).shipment_group_id AS shipment_group_id FROM fulfillments)
    WHERE current_active = 1
    ORDER BY shipment_group_id, updated_at DESC, fulfillment_id DESC
)
SELECT origin.state AS from_state,
       destination.state AS to_state,
       count(*) AS shipments,
       count(delivered_at) AS delivered,
       count(*) FILTER (list_contains(states, 'SHIPMENT_ATTEMPTED_UNDELIVERED')) AS attempted,
       count(*) FILTER (list_contains(states, 'SHIPMENT_RTO')) AS returned,
       quantile_disc(transit_hours, 0.5) FILTER (transit_hours >= 0) AS p50_hours,
       quantile_disc(transit_hours, 0.9) FILTER (transit_hours >= 0) AS p90_hours
FROM shipment_journeys
LEFT JOIN plan USING (shipment_group_id)
LEFT JOIN unit_places origin ON origin.org_unit_id = shipfrom_address_id
LEFT JOIN unit_places destination ON destination.org_unit_id = shipto_address_id
GROUP BY ALL
