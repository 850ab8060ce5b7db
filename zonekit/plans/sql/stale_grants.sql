SELECT tenant, table_name, user_name, permission, scope, target,
    CASE WHEN count(table_id) = 0 THEN 'unknown_table'
         WHEN NOT bool_or(survives) THEN 'purged_table'
         WHEN scope = 'column'
             AND NOT bool_or(survives AND list_contains(column_names || partition_keys, target))
             THEN 'unknown_column' END AS problem
FROM grant_states
LEFT JOIN (SELECT *, NOT EXISTS (FROM cleanups c WHERE c.location = t.location) AS survives
           FROM described_tables t) USING (tenant, table_name)
WHERE in_force
GROUP BY 1, 2, 3, 4, 5, 6
HAVING problem IS NOT NULL
