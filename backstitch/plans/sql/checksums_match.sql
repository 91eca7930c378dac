SELECT CASE WHEN
  (SELECT md5(string_agg(CAST(default_billing AS VARCHAR) || CAST(default_shipping AS VARCHAR), ',' ORDER BY entity_id))
     FROM customer_entity WHERE default_billing IS NOT NULL AND default_shipping IS NOT NULL)
  =
  (SELECT md5(string_agg(CAST(default_billing AS VARCHAR) || CAST(default_shipping AS VARCHAR), ',' ORDER BY entity_id))
     FROM backup_customer_entity WHERE default_billing IS NOT NULL AND default_shipping IS NOT NULL)
  THEN 'True' ELSE 'False' END AS checksums_match
