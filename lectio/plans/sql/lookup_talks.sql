-- Status of every requested talk id (null is one value) with its request count.
WITH k AS (SELECT talk_id, count(DISTINCT seq) AS requests FROM classroom_talk_requests GROUP BY talk_id)
SELECT k.talk_id,
       CASE WHEN k.talk_id IS NULL OR k.talk_id = '' THEN 'missing' WHEN t.id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       CASE WHEN k.talk_id <> '' AND t.id IS NOT NULL THEN t.title END AS title,
       CASE WHEN k.talk_id <> '' AND t.id IS NOT NULL THEN t.slug END AS slug,
       k.requests
FROM k LEFT JOIN talks t ON t.id = k.talk_id
