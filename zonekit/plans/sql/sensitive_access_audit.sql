SELECT table_id, column_name, coalesce(user_name, '*') AS user_name, label,
    CASE WHEN count(verb) = 0 THEN 'open' WHEN bool_or(scope <> 'rows') THEN 'all_rows'
         ELSE 'some_rows' END AS access
FROM (SELECT *
      FROM column_labels
      WHERE label IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY table_id, column_name
                                 ORDER BY labelled_at DESC, label_id DESC) = 1)
JOIN described_tables USING (table_id)
LEFT JOIN grant_states USING (tenant, table_name)
WHERE label IN ('email', 'phone', 'ip_address', 'person_name', 'street_address')
    AND list_contains(column_names, column_name)
    AND (verb IS NULL OR can_read AND (scope <> 'column' OR target = column_name))
GROUP BY 1, 2, 3, 4
