WITH s AS (SELECT DISTINCT entity_id FROM migration_scope),
c AS (SELECT parent_id, count(*) AS n FROM customer_address_entity GROUP BY parent_id),
f AS (SELECT count(*) AS failing FROM s LEFT JOIN c ON c.parent_id = s.entity_id WHERE coalesce(c.n, 0) <> 1)
SELECT failing = 0 AS passed, failing FROM f
