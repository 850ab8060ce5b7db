WITH turns AS (
    SELECT *
    FROM (SELECT *, [tenant, table_name, user_name, permission, scope, target] AS id FROM grant_events)
    QUALIFY verb <> lag(verb, 1, 'REVOKE') OVER (PARTITION BY id ORDER BY command_no)
)
SELECT tenant, table_name, user_name, permission, scope, target,
    ((row_number() OVER w + 1) // 2)::INT AS period_no,
    uploaded_at AS granted_at, lead(uploaded_at) OVER w AS revoked_at
FROM turns
WINDOW w AS (PARTITION BY id ORDER BY command_no)
QUALIFY verb = 'GRANT'
