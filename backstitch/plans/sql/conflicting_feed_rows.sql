WITH cleaned AS (
  SELECT buyer_id,
         CASE WHEN street IN ('NULL', '') THEN NULL ELSE street END AS street,
         CASE WHEN city IN ('NULL', '') THEN NULL ELSE city END AS city,
         CASE WHEN postcode IN ('NULL', '') THEN NULL ELSE postcode END AS postcode
  FROM address_feed WHERE buyer_id IS NOT NULL),
v AS (SELECT buyer_id, street, city, postcode, count(*) AS n FROM cleaned GROUP BY ALL)
SELECT buyer_id, count(*) AS variants, sum(n) AS feed_rows FROM v GROUP BY buyer_id HAVING count(*) >= 2
