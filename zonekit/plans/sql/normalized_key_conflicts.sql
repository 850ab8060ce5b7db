SELECT *
FROM attribute_votes
QUALIFY count(*) OVER (PARTITION BY entity, key_value, attribute_name) > 1
