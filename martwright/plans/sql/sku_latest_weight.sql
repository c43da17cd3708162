SELECT DISTINCT ON (sku_id)
       item.item_id[33:60] AS sku_id, item.unit_weight_in_gm AS unit_weight_gms
FROM (SELECT unnest(catalogue_items) AS item FROM listings)
WHERE item.item_id IS NOT NULL
ORDER BY sku_id, item.updated_at DESC NULLS LAST, unit_weight_gms DESC NULLS LAST
