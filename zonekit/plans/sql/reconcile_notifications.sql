SELECT bucket, object_key,
    CASE WHEN size_bytes IS NULL THEN 'gone' WHEN count(message_id) = 0 THEN 'unannounced'
         ELSE 'live' END AS state,
    count(message_id) AS notices, max(sent_at) AS last_sent_at, size_bytes
FROM notices
FULL JOIN lake_objects USING (bucket, object_key)
GROUP BY bucket, object_key, size_bytes
