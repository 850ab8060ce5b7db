SELECT table_id, array_to_string(folder_values, '/') AS partition_values,
    min(location || array_to_string(folders, '/')) AS location, file_format, count(*) AS files
FROM objects
JOIN catalog_tables t USING (location)
WHERE is_data AND NOT is_convertible AND len(folders) > 0
    AND len(folders) = len(list_distinct(partition_keys))
    AND NOT EXISTS (FROM catalog_partitions p
                    WHERE p.table_id = t.table_id AND p.partition_values = folder_values)
GROUP BY 1, 2, 4
