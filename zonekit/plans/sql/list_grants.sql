WITH answers AS (
    SELECT l.command_no, e.user_name, e.permission, e.scope, e.target
    FROM commands l
    JOIN grant_events e USING (tenant, table_name)
    WHERE l.verb = 'LIST' AND e.command_no < l.command_no
        AND (l.user_name IS NULL OR l.user_name = e.user_name)
    GROUP BY ALL
    HAVING arg_max(e.verb, e.command_no) = 'GRANT'
)
SELECT upload_id, line_no, tenant, table_name, a.user_name, a.permission, a.scope, a.target
FROM commands
LEFT JOIN answers a USING (command_no)
WHERE verb = 'LIST'
