SELECT vote[1] AS entity, vote[2] AS key_value, vote[3] AS attribute_name, vote[4] AS attribute_value,
    count(*) AS trades, min(traded_at) AS first_traded_at, max(traded_at) AS last_traded_at
FROM (SELECT traded_at,
          unnest([['fund', ticker, 'fund_name', fund_name],
                  ['fund', ticker, 'fund_family', fund_family],
                  ['fund', ticker, 'asset_class', asset_class],
                  ['family', fund_family, 'family_country', family_country]]) AS vote
      FROM trades)
WHERE vote[2] IS NOT NULL AND vote[4] IS NOT NULL
GROUP BY ALL
