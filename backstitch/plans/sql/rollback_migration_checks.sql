WITH rolled AS (
  SELECT c.entity_id,
         CASE WHEN b.entity_id IS NOT NULL AND c.entity_id IN (SELECT entity_id FROM migration_scope)
              THEN b.default_billing ELSE c.default_billing END AS default_billing,
         CASE WHEN b.entity_id IS NOT NULL AND c.entity_id IN (SELECT entity_id FROM migration_scope)
              THEN b.default_shipping ELSE c.default_shipping END AS default_shipping
  FROM customer_entity c LEFT JOIN backup_customer_entity b ON b.entity_id = c.entity_id)
SELECT CASE WHEN
  (SELECT md5(string_agg(CAST(default_billing AS VARCHAR) || CAST(default_shipping AS VARCHAR), ',' ORDER BY entity_id))
     FROM rolled WHERE default_billing IS NOT NULL AND default_shipping IS NOT NULL)
  =
  (SELECT md5(string_agg(CAST(default_billing AS VARCHAR) || CAST(default_shipping AS VARCHAR), ',' ORDER BY entity_id))
     FROM backup_customer_entity WHERE default_billing IS NOT NULL AND default_shipping IS NOT NULL)
  THEN 'True' ELSE 'False' END AS checksums_match,
  CASE WHEN (SELECT count(*) FROM customer_address_entity
             WHERE entity_id NOT IN (SELECT address_entity_id FROM new_address_ids))
          = (SELECT count(*) FROM backup_customer_address_entity)
  THEN 'True' ELSE 'False' END AS counts_match
