WITH j AS (
  SELECT coalesce(a.entity_id, b.entity_id) AS entity_id,
         CASE WHEN b.entity_id IS NULL THEN 'insert' WHEN a.entity_id IS NULL THEN 'delete' ELSE 'update' END AS op,
         concat_ws(',',
           CASE WHEN a.website_id IS DISTINCT FROM b.website_id THEN 'website_id' END,
           CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
           CASE WHEN a.firstname IS DISTINCT FROM b.firstname THEN 'firstname' END,
           CASE WHEN a.lastname IS DISTINCT FROM b.lastname THEN 'lastname' END,
           CASE WHEN a.phone_number IS DISTINCT FROM b.phone_number THEN 'phone_number' END,
           CASE WHEN a.default_billing IS DISTINCT FROM b.default_billing THEN 'default_billing' END,
           CASE WHEN a.default_shipping IS DISTINCT FROM b.default_shipping THEN 'default_shipping' END,
           CASE WHEN a.created_at IS DISTINCT FROM b.created_at THEN 'created_at' END,
           CASE WHEN a.updated_at IS DISTINCT FROM b.updated_at THEN 'updated_at' END,
           CASE WHEN a.is_active IS DISTINCT FROM b.is_active THEN 'is_active' END) AS changed
  FROM customer_entity a FULL OUTER JOIN backup_customer_entity b ON a.entity_id = b.entity_id)
SELECT entity_id, op, CASE WHEN op = 'update' THEN changed ELSE '' END AS changed
FROM j WHERE op <> 'update' OR changed <> ''
