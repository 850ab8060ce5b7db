SELECT table_id, tenant, table_name,
    CASE WHEN count(verb) = 0 THEN 'open' WHEN bool_or(can_read) THEN 'shared' ELSE 'locked' END
        AS status,
    count(DISTINCT user_name) FILTER (can_read) AS readers,
    count(DISTINCT user_name) FILTER (can_read AND scope = 'table') AS table_readers,
    count(DISTINCT user_name) FILTER (can_read AND scope = 'column') AS column_readers,
    count(DISTINCT user_name) FILTER (can_read AND scope = 'rows') AS row_readers
FROM described_tables
LEFT JOIN grant_states USING (tenant, table_name)
GROUP BY 1, 2, 3
