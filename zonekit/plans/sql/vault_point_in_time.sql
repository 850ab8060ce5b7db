SELECT account_id, snapshot_date,
    last(change_id ORDER BY loaded_at, changed_at, change_id) FILTER (satellite = 'profile')
        AS profile_change_id,
    last(change_id ORDER BY loaded_at, changed_at, change_id) FILTER (satellite = 'contact')
        AS contact_change_id
FROM (SELECT *, make_date(2024, unnest(range(2, 8)), 1) AS snapshot_date FROM satellite_rows)
WHERE loaded_at < snapshot_date
GROUP BY ALL
