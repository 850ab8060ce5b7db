SELECT message_id, sent_at, body, count(*) AS deliveries,
    CASE WHEN json_valid(body) THEN body ELSE 'null' END AS parsed,
    json_extract(parsed, '$.Records[*]') AS records,
    [coalesce(json_type(r, '$.s3.bucket.name') = 'VARCHAR'
              AND json_type(r, '$.s3.object.key') = 'VARCHAR', false) FOR r IN records] AS is_notice
FROM queue_messages
GROUP BY message_id, sent_at, body
