-- uses: booked_lines
SELECT order_line_id,
       try_cast(properties AS JSON) ->> '/promotion_info/ad_group_id' AS ad_group_id,
       if(regexp_full_match(ad_group_id, '[-+.0-9eE]+') AND try_cast(ad_group_id AS DOUBLE) >= 1,
          1, 0) AS is_promoted
FROM booked_lines
