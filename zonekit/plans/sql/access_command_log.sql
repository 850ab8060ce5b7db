SELECT upload_id, line_no, tenant, status, verb, permission, table_name, user_name, scope,
    array_to_string(targets, ',') AS target
FROM commands
