-- Each line's bounds and labels, as a map by scope.
-- uses: line_scopes, activity_bounds
SELECT order_line_id, map_from_entries(list((line.scope, {
           'first': first_order,
           'last': last_order,
           'by_week': if(ifnull(first_week = year(order_date_time) || '/' || week(order_date_time),
                                starts_with(line.scope, 'buyer')), 'New', 'Repeat'),
           'by_month': if(date_diff('month', first_order, order_date_time) <> 0, 'Repeat', 'New')
       }))) AS history
FROM line_scopes line
LEFT JOIN activity_bounds bounds
    ON bounds.scope = line.scope
   AND bounds.org_id = line.org_id
   AND bounds.other_key IS NOT DISTINCT FROM line.other_key
GROUP BY order_line_id
