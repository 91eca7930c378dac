WITH cur AS (SELECT * FROM customer_address_entity WHERE parent_id IN (SELECT entity_id FROM migration_scope)),
bak AS (SELECT * FROM backup_customer_address_entity WHERE parent_id IN (SELECT entity_id FROM migration_scope)),
e AS (SELECT count(*) AS n FROM (SELECT * FROM cur EXCEPT ALL SELECT * FROM bak)),
m AS (SELECT count(*) AS n FROM (SELECT * FROM bak EXCEPT ALL SELECT * FROM cur))
SELECT (e.n = 0 AND m.n = 0) AS passed, e.n AS extra, m.n AS missing FROM e, m
