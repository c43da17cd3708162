-- uses: enriched_mart_rebuild
SELECT order_month, category,
       count(DISTINCT shipment_group_id) AS shipments,
       count(DISTINCT shipment_group_id) FILTER (free_shipping = 'Yes') AS free_shipments,
       sum(logistics_charge) AS logistics_cost,
       sum(if(free_shipping = 'Yes', logistics_charge, 0)) AS subsidy,
       sum(ifnull(total_line_amount, 0)::DECIMAL(18, 2))::DOUBLE AS gmv,
       subsidy / nullif(logistics_cost, 0) AS subsidy_share
FROM enriched_mart_rebuild
WHERE include IS NULL AND logistics_charge IS NOT NULL
GROUP BY order_month, category
