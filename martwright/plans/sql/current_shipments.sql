-- The newest active version of each shipment.
SELECT DISTINCT ON (shipment_group_id) *
FROM shipment_groups
WHERE current_active = 1
ORDER BY shipment_group_id, updated_at DESC
