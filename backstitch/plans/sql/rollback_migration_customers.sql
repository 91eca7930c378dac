SELECT c.entity_id,
       CASE WHEN b.entity_id IS NOT NULL AND c.entity_id IN (SELECT entity_id FROM migration_scope)
            THEN b.default_billing ELSE c.default_billing END AS default_billing,
       CASE WHEN b.entity_id IS NOT NULL AND c.entity_id IN (SELECT entity_id FROM migration_scope)
            THEN b.default_shipping ELSE c.default_shipping END AS default_shipping
FROM customer_entity c LEFT JOIN backup_customer_entity b ON b.entity_id = c.entity_id
