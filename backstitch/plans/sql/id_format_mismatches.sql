WITH per_text AS (SELECT buyer_id, count(*) AS feed_rows FROM address_feed WHERE buyer_id IS NOT NULL GROUP BY buyer_id),
named AS (
  SELECT buyer_id, feed_rows,
         TRY_CAST(regexp_extract(trim(buyer_id, ' ' || chr(9)), '^([0-9]+)', 1) AS BIGINT) AS entity_id
  FROM per_text WHERE regexp_full_match(trim(buyer_id, ' ' || chr(9)), '[0-9]+(\.0*)?'))
SELECT buyer_id, entity_id, feed_rows FROM named
WHERE buyer_id <> CAST(entity_id AS VARCHAR)
  AND entity_id IN (SELECT entity_id FROM customer_entity)
