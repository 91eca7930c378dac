SELECT max(entity_id) + 1 AS next_id FROM customer_address_entity
