WITH feed AS (
  SELECT source_ordinal, buyer_id,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE)
              WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
              THEN TRY_CAST(order_date[7:10] || '-' || order_date[4:5] || '-' || order_date[1:2] AS DATE) END AS day
  FROM address_feed),
dated AS (SELECT *, row_number() OVER (ORDER BY source_ordinal) AS at FROM feed WHERE day IS NOT NULL),
late AS (
  SELECT a.source_ordinal, a.buyer_id, a.day
  FROM dated a JOIN dated b ON b.at BETWEEN a.at - 10 AND a.at + 10 AND b.at <> a.at
  GROUP BY ALL HAVING 2 * count(*) FILTER (b.day >= a.day + 2) > count(*))
SELECT source_ordinal, buyer_id, day AS order_date,
       buyer_id IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM feed f WHERE f.buyer_id = late.buyer_id AND f.source_ordinal < late.source_ordinal) AS wins,
       (SELECT count(*) FROM feed f WHERE f.buyer_id = late.buyer_id AND f.day > late.day) AS newer_rows
FROM late
