SELECT *,
    EXISTS (FROM lake_objects o WHERE o.bucket = p.bucket AND o.object_key = converted_key)
        AS converted_key_taken,
    EXISTS (FROM lake_objects o WHERE o.bucket = p.bucket AND o.object_key = archive_key)
        AS archive_key_taken
FROM (SELECT bucket, object_key,
          regexp_replace(object_key, '[^./]*$', if(extension = 'xml', 'json', 'csv')) AS converted_key,
          regexp_replace(object_key, '^[^/]*/[^/]*', '\0-gen-raw') AS archive_key
      FROM objects
      WHERE is_data AND extension IN ('xml', 'xlsx')) p
