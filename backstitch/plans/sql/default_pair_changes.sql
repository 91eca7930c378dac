SELECT coalesce(b.entity_id, a.entity_id) AS entity_id,
       b.default_billing AS backup_billing, b.default_shipping AS backup_shipping,
       a.default_billing AS billing, a.default_shipping AS shipping
FROM backup_customer_entity b FULL OUTER JOIN customer_entity a ON a.entity_id = b.entity_id
WHERE a.entity_id IS NULL OR b.entity_id IS NULL
   OR a.default_billing IS DISTINCT FROM b.default_billing
   OR a.default_shipping IS DISTINCT FROM b.default_shipping
