SELECT message_id, record_no, sent_at, bucket, region, object_key FROM notices
