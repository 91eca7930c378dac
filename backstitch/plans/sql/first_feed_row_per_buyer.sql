SELECT buyer_id, source_ordinal, street, city, postcode, buyer_phone
FROM (SELECT *, row_number() OVER (PARTITION BY buyer_id ORDER BY source_ordinal) AS rn
      FROM address_feed WHERE buyer_id IS NOT NULL)
WHERE rn = 1
