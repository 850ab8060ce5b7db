SELECT message_id, record_no::INT AS record_no, sent_at,
    record ->> '$.s3.bucket.name' AS bucket,
    CASE WHEN json_type(record, '$.awsRegion') = 'VARCHAR' THEN record ->> '$.awsRegion' END AS region,
    url_decode(replace(record ->> '$.s3.object.key', '+', ' ')) AS object_key
FROM (SELECT message_id, sent_at, unnest(records) AS record, unnest(is_notice) AS counts,
          generate_subscripts(records, 1) AS record_no
      FROM message_records)
WHERE counts
