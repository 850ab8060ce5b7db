SELECT *,
    split_part(bucket, '-s3-', 1) AS tenant,
    string_split(object_key, '/') AS segments,
    segments[-1] AS name,
    coalesce(array_to_string(segments[:-2], '/'), '') AS folder,
    lower(string_split(name, '.')[-1]) AS extension,
    's3://' || bucket || '/' || segments[1] || '/' || segments[2] || '/' AS location,
    segments[3:-2] AS folders,
    [coalesce(nullif(regexp_extract(f, '(?s)=(.*)', 1), ''), f) FOR f IN folders] AS folder_values,
    len(segments) >= 3 AND name <> '' AND NOT regexp_matches(folder, '-gen-raw|\.') AS is_data,
    extension IN ('xml', 'xls', 'xlsx', 'md') AS is_convertible
FROM lake_objects
