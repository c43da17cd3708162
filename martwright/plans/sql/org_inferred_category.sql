SELECT org_id,
       min(try_cast(data AS JSON) ->> '/categories/0/categoryName') AS inferred_product_category
FROM org_prefs
WHERE [section, sub_section, status] = ['insights', 'categories', 'ENABLED']
GROUP BY ALL
