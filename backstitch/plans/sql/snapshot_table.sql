SELECT entity_id, parent_id, street, created_at FROM customer_address_entity
