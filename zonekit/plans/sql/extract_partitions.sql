SELECT bucket, object_key, (n - 1)::INT AS folder_no,
    if(contains(folders[n], '='), split_part(folders[n], '=', 1), 'partition_' || folder_no)
        AS partition_name,
    folder_values[n] AS partition_value
FROM (SELECT *, generate_subscripts(folders, 1) AS n FROM objects WHERE is_data)
