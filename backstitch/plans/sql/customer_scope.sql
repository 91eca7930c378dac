WITH latest AS (
  SELECT entity_id,
         CASE WHEN firstname IN ('NULL', '') THEN NULL ELSE firstname END AS firstname,
         CASE WHEN lastname IN ('NULL', '') THEN NULL ELSE lastname END AS lastname,
         CASE WHEN phone_number IN ('NULL', '') THEN NULL ELSE phone_number END AS phone_number
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY export_row DESC) AS rn FROM customer_export)
  WHERE rn = 1),
firsts AS (
  SELECT buyer_id, source_ordinal,
         CASE WHEN street IN ('NULL', '') THEN NULL ELSE street END AS street,
         CASE WHEN city IN ('NULL', '') THEN NULL ELSE city END AS city,
         CASE WHEN postcode IN ('NULL', '') THEN NULL ELSE postcode END AS postcode,
         CASE WHEN buyer_phone IN ('NULL', '') THEN NULL ELSE buyer_phone END AS buyer_phone
  FROM (SELECT *, row_number() OVER (PARTITION BY buyer_id ORDER BY source_ordinal) AS rn
        FROM address_feed WHERE buyer_id IS NOT NULL)
  WHERE rn = 1),
chosen AS (
  SELECT f.*, l.firstname, l.lastname, l.phone_number,
         coalesce(l.phone_number, f.buyer_phone) AS telephone,
         concat_ws(',',
           CASE WHEN l.firstname IS NULL THEN 'firstname' END,
           CASE WHEN l.lastname IS NULL THEN 'lastname' END,
           CASE WHEN coalesce(l.phone_number, f.buyer_phone) IS NULL THEN 'telephone' END) AS reason
  FROM firsts f JOIN latest l ON f.buyer_id = l.entity_id),
start_id AS (SELECT coalesce(max(entity_id), 0) + 1 AS s FROM customer_address_entity),
new_addresses AS (
  SELECT (SELECT s FROM start_id) + row_number() OVER (ORDER BY source_ordinal) - 1 AS entity_id,
         CAST(buyer_id AS BIGINT) AS parent_id, street, city, postcode, 'AR' AS country_id,
         firstname, lastname, telephone, source_ordinal,
         CASE WHEN phone_number IS NOT NULL THEN 'export' ELSE 'feed' END AS source
  FROM chosen WHERE reason = ''),
scope AS (
  SELECT DISTINCT CAST(entity_id AS BIGINT) AS entity_id FROM customer_export
  WHERE regexp_full_match(entity_id, '[0-9]+')
    AND TRY_CAST(entity_id AS BIGINT) NOT IN (
      SELECT TRY_CAST(buyer_id AS BIGINT) FROM chosen WHERE regexp_full_match(buyer_id, '[0-9]+')
      GROUP BY 1 HAVING bool_and(reason <> ''))),
ledger AS (
  SELECT entity_id - (SELECT s FROM start_id) + 1 AS id, entity_id AS address_entity_id FROM new_addresses),
next_customers AS (
  SELECT c.* REPLACE (
           CASE WHEN t.parent_id IS NOT NULL THEN t.target ELSE c.default_billing END AS default_billing,
           CASE WHEN t.parent_id IS NOT NULL THEN t.target ELSE c.default_shipping END AS default_shipping)
  FROM customer_entity c
  LEFT JOIN (SELECT parent_id, max(entity_id) AS target FROM new_addresses GROUP BY parent_id) t
    ON c.entity_id = t.parent_id),
next_addresses AS (
  SELECT entity_id, parent_id FROM customer_address_entity
  UNION ALL SELECT entity_id, parent_id FROM new_addresses)
SELECT entity_id FROM scope
