SELECT CASE WHEN (SELECT count(*) FROM customer_address_entity) = (SELECT count(*) FROM backup_customer_address_entity)
  THEN 'True' ELSE 'False' END AS counts_match
