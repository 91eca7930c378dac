WITH d AS (
  SELECT count(*) AS differing
  FROM customer_entity a FULL OUTER JOIN backup_customer_entity b ON a.entity_id = b.entity_id
  WHERE a.entity_id IS NULL OR b.entity_id IS NULL
     OR a.default_billing IS DISTINCT FROM b.default_billing
     OR a.default_shipping IS DISTINCT FROM b.default_shipping)
SELECT differing = 0 AS checksums_match, differing FROM d
