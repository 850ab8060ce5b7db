SELECT tenant, table_name, user_name, permission, scope, target,
    uploaded_at AS granted_at, upload_id, line_no
FROM grant_states
WHERE in_force
