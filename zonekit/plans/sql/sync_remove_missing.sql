WITH addresses AS (
    SELECT 's3://' || bucket || '/' || object_key AS address FROM objects WHERE is_data
), raw_tables AS (
    SELECT *, NOT EXISTS (FROM addresses WHERE starts_with(address, location)) AS is_gone
    FROM catalog_tables
    WHERE file_format IN ('csv', 'json')
)
SELECT 'table' AS entry_type, table_id AS entry_id, table_id, location FROM raw_tables WHERE is_gone
UNION ALL
SELECT 'partition', partition_id, table_id, p.location
FROM catalog_partitions p
JOIN raw_tables USING (table_id)
WHERE is_gone OR NOT EXISTS (FROM addresses WHERE starts_with(address, p.location || '/'))
