SELECT bucket,
    CASE WHEN json_valid(body) THEN body ELSE 'null' END AS config,
    coalesce((config -> '$.replicate')::VARCHAR = 'true'
             AND json_type(config, '$.repl_db_info.db_name') = 'VARCHAR'
             AND json_type(config, '$.repl_db_info.db_schema') = 'VARCHAR', false) AS replicate,
    CASE WHEN body IS NULL THEN 'absent'
         WHEN replicate OR (config -> '$.replicate')::VARCHAR = 'false' THEN 'valid'
         ELSE 'invalid' END AS config_status,
    if(replicate, config ->> '$.repl_db_info.db_name', '') AS db_name,
    if(replicate, config ->> '$.repl_db_info.db_schema', '') AS db_schema,
    coalesce(CASE WHEN config_status = 'valid' AND json_type(config, '$.glue_database') = 'VARCHAR'
                  THEN nullif(config ->> '$.glue_database', '') END,
             (SELECT acronym FROM lake_settings WHERE code = 'gluedb' ORDER BY line_no DESC LIMIT 1))
        || '_' || regexp_replace(tenant, '[-_]', '', 'g') || '_raw' AS database_name,
    EXISTS (FROM tenant_registry WHERE acronym = tenant) AS is_known,
    coalesce((SELECT id FROM tenant_registry WHERE acronym = tenant ORDER BY line_no DESC LIMIT 1), '')
        AS account_id
FROM (SELECT DISTINCT bucket, tenant FROM objects)
LEFT JOIN bucket_configs USING (bucket)
