WITH slots AS (
  SELECT entity_id, 'default_billing' AS "column", default_billing AS address_id FROM customer_entity WHERE default_billing IS NOT NULL
  UNION ALL
  SELECT entity_id, 'default_shipping' AS "column", default_shipping AS address_id FROM customer_entity WHERE default_shipping IS NOT NULL)
SELECT s.entity_id, s."column", s.address_id,
       CASE WHEN a.entity_id IS NULL THEN 'missing' ELSE 'other_customer' END AS problem
FROM slots s LEFT JOIN customer_address_entity a ON a.entity_id = s.address_id
WHERE a.entity_id IS NULL OR a.parent_id IS DISTINCT FROM s.entity_id
