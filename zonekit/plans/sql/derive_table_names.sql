SELECT location, tenant, account_id, database_name, replace(segments[2], '-', '_') AS table_name,
    tenant || '-' || segments[1] || '-' || segments[2] || '-raw-crawler-prd' AS crawler_name,
    count(*) AS files
FROM objects
JOIN bucket_settings USING (bucket)
WHERE is_data
GROUP BY ALL
