SELECT *,
    's3://' || bucket || '/' || nullif(regexp_extract(line, '^[^/]+/[^/]+'), '') || '/' AS location
FROM control_lines
WHERE kind = 'cleanup'
