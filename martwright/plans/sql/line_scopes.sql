-- Each line with the seven histories that it belongs to.
-- uses: line_mart_rebuild
SELECT DISTINCT order_line_id, include, order_date_time, scope, org_id, other_key
FROM line_mart_rebuild,
     LATERAL (VALUES ('buyer', buyer_org_id, NULL),
                     ('buyerseller', buyer_org_id, seller_org_id),
                     ('buyer_cat', buyer_org_id, category),
                     ('buyer_bu', buyer_org_id, business_unit),
                     ('seller', seller_org_id, NULL),
                     ('seller_cat', seller_org_id, category),
                     ('seller_bu', seller_org_id, business_unit)) scopes (scope, org_id, other_key)
