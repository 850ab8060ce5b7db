WITH datasets AS (
    SELECT location, database_name, replace(segments[2], '-', '_') AS table_name, is_known,
        tenant || '-' || segments[1] || '-' || segments[2] || '-raw-crawler-prd' AS crawler_name,
        count(*) AS files, min(modified_at) AS first_file,
        count(DISTINCT folder_values) FILTER (len(folders) > 0 AND NOT EXISTS (
            FROM catalog_tables t JOIN catalog_partitions USING (table_id)
            WHERE t.location = o.location AND partition_values = folder_values)) AS unlisted
    FROM objects o
    JOIN bucket_settings USING (bucket)
    WHERE is_data AND NOT is_convertible
    GROUP BY 1, 2, 3, 4, 5
), settled AS (
    SELECT *,
        CASE WHEN NOT is_known THEN 'unknown_tenant'
             WHEN location IN (SELECT location FROM catalog_tables) THEN 'add_partitions'
             WHEN EXISTS (FROM catalog_tables t
                          WHERE t.database_name = d.database_name AND t.table_name = d.table_name)
                 THEN 'name_taken' END AS verdict
    FROM datasets d
), claims AS (
    SELECT *, row_number() OVER (PARTITION BY verdict, database_name, table_name
                                 ORDER BY first_file, location) AS claim_no
    FROM settled
)
SELECT location, database_name, table_name, crawler_name,
    coalesce(verdict, if(claim_no = 1, 'create_table', 'name_taken')) AS action, files,
    if(action IN ('create_table', 'add_partitions'), unlisted, 0) AS unlisted_partitions
FROM claims
