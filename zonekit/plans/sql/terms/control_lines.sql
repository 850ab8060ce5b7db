SELECT upload_id, bucket, uploaded_at, line_no::INT AS line_no, line,
    split_part(bucket, '-s3-', 1) AS tenant,
    CASE WHEN contains(name, 'access-config.txt') THEN 'policy'
         WHEN contains(name, 'cleanup.txt') THEN 'cleanup' END AS kind,
    row_number() OVER (ORDER BY uploaded_at, upload_id, line_no) AS command_no
FROM (SELECT *, trim(unnest(lines), ' ' || chr(9)) AS line, generate_subscripts(lines, 1) AS line_no
      FROM (SELECT *, string_split_regex(body, '\r?\n') AS lines,
                string_split(object_key, '/')[-1] AS name,
                regexp_replace(object_key, '[^/]*$', '') AS folder
            FROM control_files))
WHERE line <> '' AND contains(folder, '.') AND NOT contains(folder, '-gen-raw')
