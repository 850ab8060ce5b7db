SELECT message_id, deliveries, len([1 FOR counts IN is_notice IF counts]) AS notices,
    CASE WHEN json_type(parsed) <> 'OBJECT' THEN 'malformed_body'
         WHEN len(records) = 0 THEN 'no_records'
         WHEN notices < len(records) THEN 'bad_record' END AS error,
    if(error IS NULL, 200, 400) AS status_code,
    CASE WHEN error IS NULL THEN 'done' WHEN deliveries >= 10 THEN 'dead_letter' ELSE 'retry' END
        AS state
FROM message_records
