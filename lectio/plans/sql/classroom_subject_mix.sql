-- Entries and distinct videos per class and subject (null subject is its own group).
WITH e AS (SELECT classroom_id, unnest(assignments) AS e, unnest(generate_series(0, len(assignments) - 1)) AS pos
      FROM classrooms WHERE len(assignments) > 0),
f AS (SELECT classroom_id, pos, e.prof_email AS prof_email, e.subject AS subject, e.video_id AS video_id, e."date" AS "date" FROM e)
SELECT classroom_id, subject, count(*) AS entries, count(DISTINCT video_id) AS videos
FROM f WHERE video_id IS NOT NULL AND video_id <> '' GROUP BY classroom_id, subject
