-- Non-null link targets that are no talk slug, with link and source counts.
SELECT slug, count(*) AS links, count(DISTINCT id) AS sources
FROM related WHERE slug IS NOT NULL AND slug NOT IN (SELECT slug FROM talks)
GROUP BY slug
