SELECT split_part(bucket, '-s3-', 1) AS tenant, sent_at::DATE AS sent_day, count(*) AS notices,
    count(DISTINCT (bucket, object_key)) AS objects,
    count(DISTINCT (bucket, string_split(object_key, '/')[:2]))
        FILTER (regexp_full_match(object_key, '([^/.]*/){2,}[^/]+')
                AND NOT regexp_matches(object_key, '(?s)-gen-raw.*/')) AS datasets
FROM notices
GROUP BY 1, 2
