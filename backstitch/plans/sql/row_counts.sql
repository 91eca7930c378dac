SELECT 'customer_entity' AS table_name, count(*) AS rows FROM customer_entity
UNION ALL SELECT 'backup_customer_entity', count(*) FROM backup_customer_entity
UNION ALL SELECT 'customer_address_entity', count(*) FROM customer_address_entity
UNION ALL SELECT 'backup_customer_address_entity', count(*) FROM backup_customer_address_entity
UNION ALL SELECT 'new_address_ids', count(*) FROM new_address_ids
UNION ALL SELECT 'migration_scope', count(*) FROM migration_scope
UNION ALL SELECT 'address_feed', count(*) FROM address_feed
UNION ALL SELECT 'customer_export', count(*) FROM customer_export
UNION ALL SELECT 'feed_csv_lines', count(*) FROM feed_csv_lines
