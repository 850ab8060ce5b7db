SELECT *, verb = 'GRANT' AS in_force, in_force AND permission IN ('SELECT', 'ALL') AS can_read
FROM grant_events
QUALIFY command_no
    = max(command_no) OVER (PARTITION BY tenant, table_name, user_name, permission, scope, target)
