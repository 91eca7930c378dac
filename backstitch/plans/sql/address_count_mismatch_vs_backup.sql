WITH s AS (SELECT DISTINCT entity_id FROM migration_scope),
c AS (SELECT parent_id, count(*) AS n FROM customer_address_entity GROUP BY parent_id),
b AS (SELECT parent_id, count(*) AS n FROM backup_customer_address_entity GROUP BY parent_id)
SELECT s.entity_id AS parent_id, coalesce(c.n, 0) AS current, coalesce(b.n, 0) AS backup
FROM s LEFT JOIN c ON c.parent_id = s.entity_id LEFT JOIN b ON b.parent_id = s.entity_id
WHERE coalesce(c.n, 0) <> coalesce(b.n, 0)
