SELECT tenant, table_name, user_name, permission, scope, unnest(targets) AS target,
    verb, uploaded_at, upload_id, line_no, command_no
FROM commands
