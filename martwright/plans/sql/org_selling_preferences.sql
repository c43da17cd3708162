WITH earliest AS (
    SELECT DISTINCT ON (org_id) org_id, created_at, try_cast(data AS JSON) AS doc
    FROM org_prefs
    WHERE regexp_matches(data, 'isSellingEnabled|sellingCategories')
    ORDER BY org_id, created_at NULLS FIRST, data
),
buckets (precedence, keywords, bucket) AS (
    VALUES (1, 'appliances|electronics|computers', 'Acc & CE'),
           (2, 'mobiles', 'Phones'),
           (3, 'clothing|fashion', 'Clothing'),
           (4, 'fmcg', 'Food-FMCG'),
           (5, 'home_and_kitchen', 'Home & Kitchen'),
           (6, 'stationary', 'Stationery & Office Supplies'),
           (7, 'toy_and_babycare', 'Toys & Baby Care'),
           (8, 'footwear', 'Footwear')
)
SELECT org_id,
       doc ->> 'isSellingEnabled' AS is_selling_enabled,
       created_at AS selling_enabled_time,
       doc ->> 'sellingCategories' AS pref_selling_categories,
       (SELECT arg_min(bucket, precedence)
        FROM buckets
        WHERE regexp_matches(doc ->> 'sellingCategories', keywords)) AS selling_category
FROM earliest
