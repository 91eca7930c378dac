SELECT entity_id, parent_id FROM customer_address_entity
WHERE entity_id NOT IN (SELECT address_entity_id FROM new_address_ids)
