SELECT source_ordinal, buyer_id FROM address_feed f
WHERE NOT EXISTS (SELECT 1 FROM customer_export e WHERE e.entity_id = f.buyer_id)
