-- Each unit with its address in parts and as one text.
SELECT *,
       try_cast(unit_address AS JSON) AS doc,
       doc ->> 'city' AS city,
       doc ->> 'state' AS state,
       doc ->> 'pincode' AS pincode,
       list_reduce(
           doc ->> ['address_line1', 'address_line2', 'address_line3', 'city', 'state', 'pincode'],
           lambda text, part: text || ',' || part) AS address
FROM org_units
