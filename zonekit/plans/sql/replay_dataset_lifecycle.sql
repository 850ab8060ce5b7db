SELECT location,
    count(*) FILTER (present AND NOT was_present) AS times_created,
    count(*) FILTER (was_present AND NOT present) AS times_dropped,
    times_created > times_dropped AS is_registered,
    max(moment) FILTER (present AND NOT was_present) AS last_created_at
FROM (SELECT *, lag(present, 1, false) OVER (PARTITION BY location ORDER BY moment, present DESC)
          AS was_present
      FROM (SELECT location, modified_at AS moment, true AS present
            FROM objects WHERE is_data AND NOT is_convertible
            UNION ALL
            SELECT location, uploaded_at, false FROM cleanups))
GROUP BY location
HAVING times_created > 0
