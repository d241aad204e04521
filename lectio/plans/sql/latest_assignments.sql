-- Per class and video: the last entry's details and the first entry's position.
WITH e AS (SELECT classroom_id, unnest(assignments) AS e, unnest(generate_series(0, len(assignments) - 1)) AS pos
      FROM classrooms WHERE len(assignments) > 0),
f AS (SELECT classroom_id, pos, e.prof_email AS prof_email, e.subject AS subject, e.video_id AS video_id, e."date" AS "date" FROM e),
latest AS (
  SELECT classroom_id, video_id, CAST(min(pos) AS INTEGER) AS first_pos,
         arg_max({'p': prof_email, 's': subject, 'd': "date"}, pos) AS last
  FROM f WHERE video_id IS NOT NULL AND video_id <> '' GROUP BY classroom_id, video_id),
la AS (SELECT classroom_id, video_id, first_pos, coalesce(last.p, 'Sconosciuto') AS prof_email, last.s AS subject,
              coalesce(last.d, '') AS "date" FROM latest)
SELECT * FROM la
