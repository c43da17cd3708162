-- uses: booked_lines, order_parties, order_tags, sheet_entries
WITH decided AS (
    SELECT order_line_id, list_position([
        order_type = 'EXCHANGE',
        contains(buyer_org_name, 'HOUSE PARENT'),
        contains(buyer_org_name, 'Housebrand'),
        contains(seller_org_name, 'Housebrand'),
        contains(buyer_org_name, 'Test-Org'),
        contains(seller_org_name, 'Test-Org'),
        order_id IN (
            SELECT key1 FROM sheet_entries WHERE sheet = 'order_tag' AND contains(value1, 'Dummy')),
        seller_id IN (SELECT key1 FROM mapping_sheets WHERE sheet = 'keep_seller'),
        seller_id IN (SELECT key1 FROM mapping_sheets WHERE sheet = 'drop_seller'),
        buyer_id IN (SELECT key1 FROM mapping_sheets WHERE sheet = 'drop_buyer'),
        order_id IN (SELECT key1 FROM mapping_sheets WHERE sheet = 'drop_order'),
        order_status = 'SELLER_ORDER_TERMINATED' AND local_at >= DATE '2019-02-01',
        order_status = 'SELLER_ORDER_BUYER_CANCEL' AND prepayment_tag IS NOT NULL,
        buyer_id IN (SELECT key1 FROM mapping_sheets WHERE sheet = 'first_party')
            AND local_at >= DATE '2019-05-01'
            AND NOT EXISTS (FROM mapping_sheets WHERE sheet = 'exempt_order' AND key1 = order_id),
        order_status = 'SELLER_ORDER_PAYMENT_OPEN',
        category = 'Fullfilment Material',
        100000000 < (
            SELECT sum(version.total_order_sp_paise) FROM seller_orders version
            WHERE version.order_id = line.order_id
              AND version.order_status = 'SELLER_ORDER_BUYER_CANCEL')
    ], true) AS rule_no
    FROM booked_lines line
    JOIN order_parties USING (order_id)
    JOIN order_tags USING (order_id)
    LEFT JOIN listings USING (listing_id)
)
SELECT order_line_id, if(rule_no <> 8, 'NO', NULL) AS include, rule_no
FROM decided
