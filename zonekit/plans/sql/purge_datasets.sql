SELECT upload_id, line_no, c.location,
    CASE WHEN c.location IS NULL THEN 'malformed' WHEN count(t.table_id) > 0 THEN 'dropped'
         ELSE 'not_found' END AS outcome,
    count(DISTINCT t.table_id) AS tables_dropped, count(partition_id) AS partitions_dropped
FROM (SELECT *, command_no = min(command_no) OVER (PARTITION BY location) AS is_first
      FROM cleanups) c
LEFT JOIN catalog_tables t ON is_first AND t.location = c.location
LEFT JOIN catalog_partitions p ON p.table_id = t.table_id
GROUP BY 1, 2, 3
