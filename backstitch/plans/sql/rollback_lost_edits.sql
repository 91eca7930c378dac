WITH edits AS (
  SELECT c.entity_id,
         c.default_billing IS DISTINCT FROM b.default_billing
           AND (c.default_billing IS NULL OR c.default_billing NOT IN (SELECT address_entity_id FROM new_address_ids)) AS billing,
         c.default_shipping IS DISTINCT FROM b.default_shipping
           AND (c.default_shipping IS NULL OR c.default_shipping NOT IN (SELECT address_entity_id FROM new_address_ids)) AS shipping
  FROM customer_entity c JOIN backup_customer_entity b USING (entity_id)
  WHERE c.entity_id IN (SELECT entity_id FROM migration_scope))
SELECT entity_id, concat_ws(',', CASE WHEN billing THEN 'default_billing' END,
                                 CASE WHEN shipping THEN 'default_shipping' END) AS changed
FROM edits WHERE billing OR shipping
