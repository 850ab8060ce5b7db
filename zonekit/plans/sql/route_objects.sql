SELECT bucket, object_key,
    CASE WHEN len(segments) >= 3 THEN segments[1] END AS source_name,
    CASE WHEN len(segments) >= 3 THEN segments[2] END AS dataset,
    name AS file_name, extension,
    CASE WHEN is_data THEN if(is_convertible, 'convert', 'metadata-generate')
         WHEN contains(folder, '-gen-raw') OR NOT contains(folder, '.') THEN 'none'
         WHEN contains(name, 'access-config.txt') THEN 'access-control'
         WHEN contains(name, 'cleanup.txt') THEN 'metadata-purger'
         ELSE 'none' END AS route
FROM objects
