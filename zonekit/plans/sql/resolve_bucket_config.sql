SELECT DISTINCT location, config_status, replicate, db_name, db_schema, database_name
FROM objects
JOIN bucket_settings USING (bucket)
WHERE is_data
