SELECT l.id, l.address_entity_id,
       CASE WHEN a.entity_id IS NULL THEN 'missing' ELSE 'out_of_scope' END AS reason
FROM new_address_ids l LEFT JOIN customer_address_entity a ON a.entity_id = l.address_entity_id
WHERE a.entity_id IS NULL OR a.parent_id IS NULL
   OR a.parent_id NOT IN (SELECT entity_id FROM migration_scope WHERE entity_id IS NOT NULL)
