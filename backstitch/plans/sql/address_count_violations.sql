WITH s AS (SELECT DISTINCT entity_id FROM migration_scope),
c AS (SELECT parent_id, count(*) AS n FROM customer_address_entity GROUP BY parent_id)
SELECT s.entity_id AS parent_id, coalesce(c.n, 0) AS addresses
FROM s LEFT JOIN c ON c.parent_id = s.entity_id
WHERE coalesce(c.n, 0) <> 1
