SELECT *
FROM (SELECT 'profile' AS satellite, *,
          to_json([account_name, segment, country, is_deleted::VARCHAR])::VARCHAR AS attributes
      FROM account_changes
      UNION ALL
      SELECT 'contact', *, to_json([email, phone, website, last_ip])::VARCHAR
      FROM account_changes)
QUALIFY attributes IS DISTINCT FROM lag(attributes)
    OVER (PARTITION BY satellite, account_id ORDER BY loaded_at, changed_at, change_id)
