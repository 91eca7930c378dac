SELECT 'customer_entity' AS table_name,
       md5(string_agg(CAST(default_billing AS VARCHAR) || CAST(default_shipping AS VARCHAR), ',' ORDER BY entity_id)) AS checksum
FROM customer_entity
WHERE default_billing IS NOT NULL AND default_shipping IS NOT NULL
UNION ALL
SELECT 'backup_customer_entity' AS table_name,
       md5(string_agg(CAST(default_billing AS VARCHAR) || CAST(default_shipping AS VARCHAR), ',' ORDER BY entity_id)) AS checksum
FROM backup_customer_entity
WHERE default_billing IS NOT NULL AND default_shipping IS NOT NULL
