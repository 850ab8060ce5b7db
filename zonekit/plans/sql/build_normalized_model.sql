WITH entities AS (
    SELECT entity, key_value, map(list(attribute_name), list(winner)) AS has
    FROM (SELECT entity, key_value, attribute_name,
              first(attribute_value ORDER BY trades DESC, attribute_value) AS winner
          FROM attribute_votes
          GROUP BY ALL)
    GROUP BY ALL
)
SELECT trade_id, ticker, fund.has['fund_name'] AS fund_name, fund.has['fund_family'] AS fund_family,
    fund.has['asset_class'] AS asset_class, house.has['family_country'] AS family_country,
    t.fund_name IS DISTINCT FROM fund.has['fund_name']
        OR t.fund_family IS DISTINCT FROM fund.has['fund_family']
        OR t.asset_class IS DISTINCT FROM fund.has['asset_class']
        OR t.family_country IS DISTINCT FROM house.has['family_country'] AS differs
FROM trades t
LEFT JOIN entities fund ON fund.entity = 'fund' AND fund.key_value = ticker
LEFT JOIN entities house ON house.entity = 'family' AND house.key_value = fund.has['fund_family']
