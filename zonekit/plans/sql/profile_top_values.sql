SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell))::INT AS value_rank,
    cell AS column_value, count(*) AS value_count,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM trade_texts
WHERE cell IS NOT NULL
GROUP BY column_name, cell
QUALIFY value_rank <= 10
