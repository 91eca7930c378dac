SELECT string_agg(CAST(address_entity_id AS VARCHAR), ',' ORDER BY address_entity_id) AS ids FROM new_address_ids
