SELECT *,
    split_part(split_part(location, '/', 3), '-s3-', 1) AS tenant,
    list_distinct([c.name FOR c IN data_columns]) AS column_names
FROM catalog_tables
