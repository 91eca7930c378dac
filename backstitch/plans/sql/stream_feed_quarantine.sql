SELECT source_ordinal, buyer_id, CASE WHEN buyer_id IS NULL THEN 'null_id' ELSE 'bad_id' END AS reason
FROM address_feed
WHERE buyer_id IS NULL OR NOT regexp_full_match(buyer_id, '[0-9]+')
