-- Number of distinct unmapped tag values, null counting as one.
SELECT count(*) AS unmapped
FROM (SELECT DISTINCT tag FROM tags WHERE tag IS NULL OR tag NOT IN (SELECT tag FROM taxonomy))
