WITH put AS (SELECT * FROM customer_address_entity EXCEPT SELECT * FROM backup_customer_address_entity)
SELECT entity_id, 'put' AS op, * EXCLUDE (entity_id) FROM put
UNION ALL BY NAME
SELECT entity_id, 'gone' AS op FROM backup_customer_address_entity
WHERE entity_id NOT IN (SELECT entity_id FROM customer_address_entity)
