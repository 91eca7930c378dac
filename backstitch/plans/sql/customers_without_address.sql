SELECT entity_id, default_billing, default_shipping FROM customer_entity c
WHERE NOT EXISTS (SELECT 1 FROM customer_address_entity a WHERE a.parent_id = c.entity_id)
