SELECT buyer_id, count(*) AS feed_rows, min(source_ordinal) AS first_ordinal
FROM address_feed f
WHERE buyer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_export e WHERE e.entity_id = f.buyer_id)
GROUP BY buyer_id
