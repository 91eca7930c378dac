WITH named AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(trim(buyer_id, ' ' || chr(9)), '^([0-9]+)', 1) AS BIGINT) AS entity_id
  FROM address_feed
  WHERE regexp_full_match(trim(buyer_id, ' ' || chr(9)), '[0-9]+(\.0*)?'))
SELECT entity_id, firstname, lastname, phone_number FROM customer_entity
WHERE entity_id IN (SELECT entity_id FROM named)
