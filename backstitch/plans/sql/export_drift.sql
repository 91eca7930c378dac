WITH latest AS (
  SELECT CAST(entity_id AS BIGINT) AS entity_id,
         CASE WHEN firstname IN ('NULL', '') THEN NULL ELSE firstname END AS firstname,
         CASE WHEN lastname IN ('NULL', '') THEN NULL ELSE lastname END AS lastname,
         CASE WHEN phone_number IN ('NULL', '') THEN NULL ELSE phone_number END AS phone_number
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY export_row DESC) AS rn FROM customer_export)
  WHERE rn = 1 AND regexp_full_match(entity_id, '[0-9]+')),
live AS (
  SELECT entity_id,
         CASE WHEN firstname IN ('NULL', '') THEN NULL ELSE firstname END AS firstname,
         CASE WHEN lastname IN ('NULL', '') THEN NULL ELSE lastname END AS lastname,
         CASE WHEN phone_number IN ('NULL', '') THEN NULL ELSE phone_number END AS phone_number
  FROM customer_entity),
j AS (
  SELECT x.entity_id,
         CASE WHEN c.entity_id IS NULL THEN 'missing'
              ELSE concat_ws(',',
                CASE WHEN x.firstname IS DISTINCT FROM c.firstname THEN 'firstname' END,
                CASE WHEN x.lastname IS DISTINCT FROM c.lastname THEN 'lastname' END,
                CASE WHEN x.phone_number IS DISTINCT FROM c.phone_number THEN 'phone_number' END) END AS changed
  FROM latest x LEFT JOIN live c ON c.entity_id = x.entity_id)
SELECT entity_id, changed FROM j WHERE changed <> ''
