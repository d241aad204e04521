-- Detail and image ids with several rows and slugs held by several talks.
SELECT 'details' AS source, id AS key, sum(c) AS "rows", count(*) AS distinct_rows
FROM (SELECT id, description, duration, publishedAt, count(*) AS c FROM details GROUP BY ALL) GROUP BY id HAVING sum(c) > 1
UNION ALL
SELECT 'images', id, sum(c), count(*) FROM (SELECT id, url, count(*) AS c FROM images GROUP BY ALL) GROUP BY id HAVING sum(c) > 1
UNION ALL
SELECT 'slug', slug, sum(c), count(*)
FROM (SELECT id, slug, speakers, title, url, count(*) AS c FROM talks GROUP BY ALL) GROUP BY slug HAVING sum(c) > 1
