SELECT tenant, table_name, user_name, permission, scope, target, in_force, upload_id, line_no
FROM grant_states
