-- Tag values (null included) equal to no taxonomy tag, with row and talk counts.
SELECT tag, count(*) AS "rows", count(DISTINCT id) AS talks
FROM tags
WHERE tag IS NULL OR tag NOT IN (SELECT tag FROM taxonomy)
GROUP BY tag
