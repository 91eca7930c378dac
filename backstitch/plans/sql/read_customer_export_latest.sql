SELECT entity_id, export_row,
       CASE WHEN firstname IN ('NULL', '') THEN NULL ELSE firstname END AS firstname,
       CASE WHEN lastname IN ('NULL', '') THEN NULL ELSE lastname END AS lastname,
       CASE WHEN phone_number IN ('NULL', '') THEN NULL ELSE phone_number END AS phone_number
FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY export_row DESC) AS rn FROM customer_export)
WHERE rn = 1
