SELECT DISTINCT ON (item.order_line_id)
       item.order_line_id, item.fulfillment_line_items_id, fulfillment_id, item.shipment_group_id
FROM (SELECT fulfillment_id, unnest(line_items) AS item FROM fulfillments)
WHERE item.current_active = 1 AND item.order_line_id IS NOT NULL
ORDER BY 1, 2 DESC NULLS LAST, 3 DESC, 4 DESC NULLS LAST
