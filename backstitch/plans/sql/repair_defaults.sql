WITH sound AS (
  SELECT c.entity_id, c.default_billing AS b, c.default_shipping AS s,
         EXISTS (SELECT 1 FROM customer_address_entity a WHERE a.entity_id = c.default_billing AND a.parent_id = c.entity_id) AS b_sound,
         EXISTS (SELECT 1 FROM customer_address_entity a WHERE a.entity_id = c.default_shipping AND a.parent_id = c.entity_id) AS s_sound
  FROM customer_entity c),
own AS (SELECT parent_id, max(entity_id) AS highest FROM customer_address_entity GROUP BY parent_id)
SELECT entity_id, b AS old_billing, s AS old_shipping,
       CASE WHEN b IS NULL OR b_sound THEN b WHEN s_sound THEN s ELSE highest END AS default_billing,
       CASE WHEN s IS NULL OR s_sound THEN s WHEN b_sound THEN b ELSE highest END AS default_shipping
FROM sound LEFT JOIN own ON parent_id = entity_id
WHERE (b IS NOT NULL AND NOT b_sound) OR (s IS NOT NULL AND NOT s_sound)
