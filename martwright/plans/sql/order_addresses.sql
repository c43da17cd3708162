-- uses: unit_places, sheet_entries
WITH plan AS (
    SELECT DISTINCT ON (seller_order_id) *
    FROM fulfillments
    WHERE current_active = 1
    ORDER BY seller_order_id, updated_at DESC, fulfillment_id DESC
),
unit AS (
    SELECT org_unit_id, address, city, state, pincode, unit_name AS org_unit_name FROM unit_places
)
SELECT seller_order_id AS order_id,
       fulfillment_center,
       destination.org_unit_id AS buyer_org_unit_id,
       COLUMNS(destination.* EXCLUDE (org_unit_id)) AS 'shipto_\0',
       district.value1 AS shipto_district,
       origin.org_unit_id AS seller_org_unit_id,
       COLUMNS(origin.* EXCLUDE (org_unit_id)) AS 'shipfrom_\0',
       top_city.value1 AS top60_mapped_city,
       top_city.value2 AS top60_tag
FROM plan
LEFT JOIN unit origin ON origin.org_unit_id = shipfrom_address_id
LEFT JOIN unit destination ON destination.org_unit_id = shipto_address_id
LEFT JOIN sheet_entries district
    ON district.sheet = 'district' AND district.key1 = destination.pincode
LEFT JOIN sheet_entries top_city
    ON top_city.sheet = 'top60'
   AND top_city.key1 = destination.state AND top_city.key2 = destination.city
