-- uses: booked_orders, org_base_rebuild
WITH party AS (
    SELECT org_id, org_name, city, state, pincode, owner_phone AS phone FROM org_base_rebuild
)
SELECT order_id,
       buyer_id AS buyer_org_id, COLUMNS(buyer.* EXCLUDE (org_id)) AS 'buyer_\0',
       seller_id AS seller_org_id, COLUMNS(seller.* EXCLUDE (org_id)) AS 'seller_\0'
FROM booked_orders
LEFT JOIN party buyer ON buyer.org_id = buyer_id
LEFT JOIN party seller ON seller.org_id = seller_id
