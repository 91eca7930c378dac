WITH named AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(trim(buyer_id, ' ' || chr(9)), '^([0-9]+)', 1) AS BIGINT) AS entity_id
  FROM address_feed
  WHERE regexp_full_match(trim(buyer_id, ' ' || chr(9)), '[0-9]+(\.0*)?'))
SELECT entity_id,
       CASE WHEN firstname = 'NULL' THEN NULL ELSE firstname END AS firstname,
       CASE WHEN lastname = 'NULL' THEN NULL ELSE lastname END AS lastname,
       CASE WHEN phone_number = 'NULL' THEN NULL ELSE phone_number END AS phone_number
FROM customer_entity
WHERE entity_id IN (SELECT entity_id FROM named)
