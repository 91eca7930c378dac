SELECT entity_id, parent_id FROM customer_address_entity a
WHERE parent_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_entity c WHERE c.entity_id = a.parent_id)
