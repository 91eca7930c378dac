WITH s AS (SELECT DISTINCT entity_id FROM migration_scope)
SELECT * FROM (
  SELECT a.entity_id,
         concat_ws(',',
           CASE WHEN a.website_id IS DISTINCT FROM b.website_id THEN 'website_id' END,
           CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
           CASE WHEN a.firstname IS DISTINCT FROM b.firstname THEN 'firstname' END,
           CASE WHEN a.lastname IS DISTINCT FROM b.lastname THEN 'lastname' END,
           CASE WHEN a.phone_number IS DISTINCT FROM b.phone_number THEN 'phone_number' END,
           CASE WHEN a.created_at IS DISTINCT FROM b.created_at THEN 'created_at' END,
           CASE WHEN a.is_active IS DISTINCT FROM b.is_active THEN 'is_active' END) AS changed
  FROM customer_entity a JOIN backup_customer_entity b ON a.entity_id = b.entity_id
  WHERE a.entity_id IN (SELECT entity_id FROM s))
WHERE changed <> ''
