SELECT 'customer_address_entity' AS table_name, count(*) AS rows,
  CAST(coalesce(sum(CAST(('0x' || substr(md5(
    CASE WHEN entity_id IS NULL THEN 'N' ELSE CAST(length(CAST(entity_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(entity_id AS VARCHAR) END || '|' ||
    CASE WHEN increment_id IS NULL THEN 'N' ELSE CAST(length(increment_id) AS VARCHAR) || ':' || increment_id END || '|' ||
    CASE WHEN parent_id IS NULL THEN 'N' ELSE CAST(length(CAST(parent_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(parent_id AS VARCHAR) END || '|' ||
    CASE WHEN created_at IS NULL THEN 'N' ELSE CAST(length(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')) AS VARCHAR) || ':' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') END || '|' ||
    CASE WHEN updated_at IS NULL THEN 'N' ELSE CAST(length(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS VARCHAR) || ':' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') END || '|' ||
    CASE WHEN is_active IS NULL THEN 'N' ELSE CAST(length(CAST(is_active AS VARCHAR)) AS VARCHAR) || ':' || CAST(is_active AS VARCHAR) END || '|' ||
    CASE WHEN city IS NULL THEN 'N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END || '|' ||
    CASE WHEN company IS NULL THEN 'N' ELSE CAST(length(company) AS VARCHAR) || ':' || company END || '|' ||
    CASE WHEN country_id IS NULL THEN 'N' ELSE CAST(length(country_id) AS VARCHAR) || ':' || country_id END || '|' ||
    CASE WHEN fax IS NULL THEN 'N' ELSE CAST(length(fax) AS VARCHAR) || ':' || fax END || '|' ||
    CASE WHEN firstname IS NULL THEN 'N' ELSE CAST(length(firstname) AS VARCHAR) || ':' || firstname END || '|' ||
    CASE WHEN lastname IS NULL THEN 'N' ELSE CAST(length(lastname) AS VARCHAR) || ':' || lastname END || '|' ||
    CASE WHEN middlename IS NULL THEN 'N' ELSE CAST(length(middlename) AS VARCHAR) || ':' || middlename END || '|' ||
    CASE WHEN postcode IS NULL THEN 'N' ELSE CAST(length(postcode) AS VARCHAR) || ':' || postcode END || '|' ||
    CASE WHEN prefix IS NULL THEN 'N' ELSE CAST(length(prefix) AS VARCHAR) || ':' || prefix END || '|' ||
    CASE WHEN region IS NULL THEN 'N' ELSE CAST(length(region) AS VARCHAR) || ':' || region END || '|' ||
    CASE WHEN region_id IS NULL THEN 'N' ELSE CAST(length(CAST(region_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(region_id AS VARCHAR) END || '|' ||
    CASE WHEN street IS NULL THEN 'N' ELSE CAST(length(street) AS VARCHAR) || ':' || street END || '|' ||
    CASE WHEN suffix IS NULL THEN 'N' ELSE CAST(length(suffix) AS VARCHAR) || ':' || suffix END || '|' ||
    CASE WHEN telephone IS NULL THEN 'N' ELSE CAST(length(telephone) AS VARCHAR) || ':' || telephone END || '|' ||
    CASE WHEN vat_id IS NULL THEN 'N' ELSE CAST(length(vat_id) AS VARCHAR) || ':' || vat_id END || '|' ||
    CASE WHEN vat_is_valid IS NULL THEN 'N' ELSE CAST(length(CAST(vat_is_valid AS VARCHAR)) AS VARCHAR) || ':' || CAST(vat_is_valid AS VARCHAR) END || '|' ||
    CASE WHEN vat_request_date IS NULL THEN 'N' ELSE CAST(length(vat_request_date) AS VARCHAR) || ':' || vat_request_date END || '|' ||
    CASE WHEN vat_request_id IS NULL THEN 'N' ELSE CAST(length(vat_request_id) AS VARCHAR) || ':' || vat_request_id END || '|' ||
    CASE WHEN vat_request_success IS NULL THEN 'N' ELSE CAST(length(CAST(vat_request_success AS VARCHAR)) AS VARCHAR) || ':' || CAST(vat_request_success AS VARCHAR) END || '|' ||
    CASE WHEN delivery_instructions IS NULL THEN 'N' ELSE CAST(length(delivery_instructions) AS VARCHAR) || ':' || delivery_instructions END
  ), 1, 15)) AS BIGINT)::HUGEINT), 0) AS VARCHAR) AS digest
FROM customer_address_entity
UNION ALL
SELECT 'backup_customer_address_entity' AS table_name, count(*) AS rows,
  CAST(coalesce(sum(CAST(('0x' || substr(md5(
    CASE WHEN entity_id IS NULL THEN 'N' ELSE CAST(length(CAST(entity_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(entity_id AS VARCHAR) END || '|' ||
    CASE WHEN increment_id IS NULL THEN 'N' ELSE CAST(length(increment_id) AS VARCHAR) || ':' || increment_id END || '|' ||
    CASE WHEN parent_id IS NULL THEN 'N' ELSE CAST(length(CAST(parent_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(parent_id AS VARCHAR) END || '|' ||
    CASE WHEN created_at IS NULL THEN 'N' ELSE CAST(length(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')) AS VARCHAR) || ':' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') END || '|' ||
    CASE WHEN updated_at IS NULL THEN 'N' ELSE CAST(length(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS VARCHAR) || ':' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') END || '|' ||
    CASE WHEN is_active IS NULL THEN 'N' ELSE CAST(length(CAST(is_active AS VARCHAR)) AS VARCHAR) || ':' || CAST(is_active AS VARCHAR) END || '|' ||
    CASE WHEN city IS NULL THEN 'N' ELSE CAST(length(city) AS VARCHAR) || ':' || city END || '|' ||
    CASE WHEN company IS NULL THEN 'N' ELSE CAST(length(company) AS VARCHAR) || ':' || company END || '|' ||
    CASE WHEN country_id IS NULL THEN 'N' ELSE CAST(length(country_id) AS VARCHAR) || ':' || country_id END || '|' ||
    CASE WHEN fax IS NULL THEN 'N' ELSE CAST(length(fax) AS VARCHAR) || ':' || fax END || '|' ||
    CASE WHEN firstname IS NULL THEN 'N' ELSE CAST(length(firstname) AS VARCHAR) || ':' || firstname END || '|' ||
    CASE WHEN lastname IS NULL THEN 'N' ELSE CAST(length(lastname) AS VARCHAR) || ':' || lastname END || '|' ||
    CASE WHEN middlename IS NULL THEN 'N' ELSE CAST(length(middlename) AS VARCHAR) || ':' || middlename END || '|' ||
    CASE WHEN postcode IS NULL THEN 'N' ELSE CAST(length(postcode) AS VARCHAR) || ':' || postcode END || '|' ||
    CASE WHEN prefix IS NULL THEN 'N' ELSE CAST(length(prefix) AS VARCHAR) || ':' || prefix END || '|' ||
    CASE WHEN region IS NULL THEN 'N' ELSE CAST(length(region) AS VARCHAR) || ':' || region END || '|' ||
    CASE WHEN region_id IS NULL THEN 'N' ELSE CAST(length(CAST(region_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(region_id AS VARCHAR) END || '|' ||
    CASE WHEN street IS NULL THEN 'N' ELSE CAST(length(street) AS VARCHAR) || ':' || street END || '|' ||
    CASE WHEN suffix IS NULL THEN 'N' ELSE CAST(length(suffix) AS VARCHAR) || ':' || suffix END || '|' ||
    CASE WHEN telephone IS NULL THEN 'N' ELSE CAST(length(telephone) AS VARCHAR) || ':' || telephone END || '|' ||
    CASE WHEN vat_id IS NULL THEN 'N' ELSE CAST(length(vat_id) AS VARCHAR) || ':' || vat_id END || '|' ||
    CASE WHEN vat_is_valid IS NULL THEN 'N' ELSE CAST(length(CAST(vat_is_valid AS VARCHAR)) AS VARCHAR) || ':' || CAST(vat_is_valid AS VARCHAR) END || '|' ||
    CASE WHEN vat_request_date IS NULL THEN 'N' ELSE CAST(length(vat_request_date) AS VARCHAR) || ':' || vat_request_date END || '|' ||
    CASE WHEN vat_request_id IS NULL THEN 'N' ELSE CAST(length(vat_request_id) AS VARCHAR) || ':' || vat_request_id END || '|' ||
    CASE WHEN vat_request_success IS NULL THEN 'N' ELSE CAST(length(CAST(vat_request_success AS VARCHAR)) AS VARCHAR) || ':' || CAST(vat_request_success AS VARCHAR) END || '|' ||
    CASE WHEN delivery_instructions IS NULL THEN 'N' ELSE CAST(length(delivery_instructions) AS VARCHAR) || ':' || delivery_instructions END
  ), 1, 15)) AS BIGINT)::HUGEINT), 0) AS VARCHAR) AS digest
FROM backup_customer_address_entity
