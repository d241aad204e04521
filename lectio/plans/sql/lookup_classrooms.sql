-- Status of every requested classroom id with its name, student count and request count.
WITH k AS (SELECT classroom_id, count(DISTINCT seq) AS requests FROM classroom_talk_requests GROUP BY classroom_id)
SELECT k.classroom_id, CASE WHEN c.classroom_id IS NULL THEN 'not_found' ELSE 'ok' END AS status, c.name,
       CASE WHEN c.classroom_id IS NOT NULL THEN CAST(coalesce(len(c.students), 0) AS INTEGER) END AS students, k.requests
FROM k LEFT JOIN classrooms c ON c.classroom_id = k.classroom_id
