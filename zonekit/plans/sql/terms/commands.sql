SELECT upload_id, line_no, uploaded_at, command_no, tenant,
    list_sort(list_distinct(regexp_extract_all(g.clause, '[^, ]+'))) AS names,
    g.verb <> '' AND NOT (upper(g.keyword) = 'COLUMNS' AND len(names) = 0) AS changes,
    CASE WHEN changes OR l.name <> '' THEN 'ok'
         WHEN upper(split_part(text, ' ', 1)) IN ('GRANT', 'REVOKE', 'LIST') THEN 'malformed'
         ELSE 'unknown_verb' END AS status,
    CASE WHEN changes THEN upper(g.verb) WHEN l.name <> '' THEN 'LIST' END AS verb,
    CASE WHEN changes THEN upper(g.permission) END AS permission,
    if(changes, g.name, nullif(l.name, '')) AS table_name,
    if(changes, g.grantee, nullif(l.grantee, '')) AS user_name,
    CASE WHEN changes THEN CASE upper(g.keyword)
        WHEN 'COLUMNS' THEN 'column' WHEN 'ROWS' THEN 'rows' ELSE 'table' END END AS scope,
    CASE WHEN scope = 'column' THEN names WHEN changes THEN [g.clause] END AS targets
FROM (SELECT *, regexp_replace(line, '[ \t]+', ' ', 'g') AS text,
          regexp_extract(text,
              '(?i)^(GRANT|REVOKE) ([^ ]+) ON ([^ ]+)(?: (COLUMNS|ROWS) (.+))? TO ([^ ]+)$',
              ['verb', 'permission', 'name', 'keyword', 'clause', 'grantee']) AS g,
          regexp_extract(text, '(?i)^LIST GRANT ON ([^ ]+)(?: TO ([^ ]+))?$', ['name', 'grantee']) AS l
      FROM control_lines
      WHERE kind = 'policy')
