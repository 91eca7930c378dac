SELECT source_ordinal, buyer_id,
       CASE WHEN street IN ('NULL', '') THEN NULL ELSE street END AS street,
       CASE WHEN city IN ('NULL', '') THEN NULL ELSE city END AS city,
       CASE WHEN postcode IN ('NULL', '') THEN NULL ELSE postcode END AS postcode,
       CASE WHEN buyer_phone IN ('NULL', '') THEN NULL ELSE buyer_phone END AS buyer_phone
FROM address_feed
