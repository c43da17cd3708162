-- uses: line_scopes
SELECT scope, org_id, other_key,
       min(order_date_time) AS first_order,
       max(order_date_time) AS last_order,
       year(first_order) || '/' || week(first_order) AS first_week
FROM line_scopes
WHERE include IS NULL AND (other_key IS NOT NULL OR scope IN ('buyer', 'seller'))
GROUP BY scope, org_id, other_key
