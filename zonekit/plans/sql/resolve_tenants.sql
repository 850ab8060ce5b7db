SELECT bucket, tenant, is_known, account_id, count(*) AS objects,
    count(*) FILTER (is_data) AS data_files, sum(size_bytes)::BIGINT AS total_bytes
FROM objects
JOIN bucket_settings USING (bucket)
GROUP BY ALL
