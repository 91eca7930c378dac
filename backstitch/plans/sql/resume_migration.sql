WITH applicable AS (
  SELECT l.id, l.address_entity_id, a.parent_id
  FROM new_address_ids l JOIN customer_address_entity a ON a.entity_id = l.address_entity_id
  WHERE a.parent_id IN (SELECT entity_id FROM migration_scope)),
targets AS (
  SELECT parent_id, address_entity_id AS target
  FROM (SELECT *, row_number() OVER (PARTITION BY parent_id ORDER BY id DESC) AS rn FROM applicable)
  WHERE rn = 1)
SELECT c.entity_id, c.default_billing AS old_billing, c.default_shipping AS old_shipping, t.target AS new_default
FROM customer_entity c JOIN targets t ON t.parent_id = c.entity_id
WHERE c.default_billing IS DISTINCT FROM t.target OR c.default_shipping IS DISTINCT FROM t.target
