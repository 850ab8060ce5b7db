WITH counts AS (
    SELECT table_name, column_name, count(*) FILTER (cell <> '') AS value_count,
        count(*) FILTER (regexp_full_match(cell, '[^@ ]+@[^@ ]+\.[A-Za-z]{2,}')) AS email_count,
        count(*) FILTER (regexp_full_match(cell,
            '(\+[0-9]{1,3}[ -])?\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}')) AS phone_count,
        count(*) FILTER (regexp_full_match(cell, '([0-9]{1,3}\.){3}[0-9]{1,3}')) AS ip_count,
        count(*) FILTER (regexp_full_match(cell, 'https?://[^ ]+')) AS url_count
    FROM (SELECT 'fund_trades' AS table_name, column_name, cell FROM trade_texts
          UNION ALL
          SELECT 'crm_accounts', column_name, cell
          FROM (FROM crm_accounts UNION ALL BY NAME SELECT NULL AS change_id)
          UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
              account_name, segment, country, email, phone, website, last_ip)))
    GROUP BY ALL
), rated AS (
    SELECT *,
        CASE WHEN best = 0 OR best * 5 < value_count * 4 THEN 'none'
             WHEN email_count = best THEN 'email' WHEN phone_count = best THEN 'phone'
             WHEN ip_count = best THEN 'ip_address' ELSE 'url' END AS label,
        CASE label WHEN 'url' THEN 1 WHEN 'none' THEN 2 WHEN 'ip_address' THEN 3 ELSE 4 END AS level,
        ['Public', 'Internal', 'Confidential', 'Highly Confidential'][level] AS sensitivity
    FROM (SELECT *, greatest(email_count, phone_count, ip_count, url_count) AS best FROM counts)
)
SELECT * EXCLUDE (best, level),
    arg_max(sensitivity, level) OVER (PARTITION BY table_name) AS table_sensitivity
FROM rated
