-- Per teacher email: entries, classes, distinct videos and the latest non-empty date text.
WITH e AS (SELECT classroom_id, unnest(assignments) AS e, unnest(generate_series(0, len(assignments) - 1)) AS pos
      FROM classrooms WHERE len(assignments) > 0),
f AS (SELECT classroom_id, pos, e.prof_email AS prof_email, e.subject AS subject, e.video_id AS video_id, e."date" AS "date" FROM e)
SELECT prof_email, count(*) AS entries, count(DISTINCT classroom_id) AS classes,
       count(DISTINCT video_id) FILTER (WHERE video_id <> '') AS videos, max("date") FILTER (WHERE "date" <> '') AS last_date
FROM f WHERE prof_email IS NOT NULL GROUP BY prof_email
