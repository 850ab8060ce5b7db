SELECT bucket, object_key,
    replace(replace(replace(url_encode(object_key), '%2F', '/'), '%20', '+'), '~', '%7E')
        AS encoded_key,
    modified_at AS event_time, size_bytes
FROM lake_objects
