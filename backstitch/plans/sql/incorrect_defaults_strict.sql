WITH scoped AS (
  SELECT * FROM customer_entity WHERE entity_id IN (SELECT entity_id FROM migration_scope)),
slots AS (
  SELECT entity_id, 'default_billing' AS "column", default_billing AS address_id FROM scoped
  UNION ALL
  SELECT entity_id, 'default_shipping' AS "column", default_shipping AS address_id FROM scoped),
judged AS (
  SELECT s.entity_id, s."column", s.address_id,
    CASE
      WHEN s.address_id IS NULL THEN 'null'
      WHEN s.address_id NOT IN (SELECT address_entity_id FROM new_address_ids WHERE address_entity_id IS NOT NULL) THEN 'not_in_ledger'
      WHEN NOT EXISTS (SELECT 1 FROM customer_address_entity a WHERE a.entity_id = s.address_id) THEN 'missing'
      WHEN EXISTS (SELECT 1 FROM customer_address_entity a WHERE a.entity_id = s.address_id
                   AND a.parent_id IS DISTINCT FROM s.entity_id) THEN 'other_customer'
    END AS problem
  FROM slots s)
SELECT * FROM judged WHERE problem IS NOT NULL
