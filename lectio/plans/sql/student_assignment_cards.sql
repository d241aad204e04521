-- Latest assignments with the assigned talk's title, image and subjects.
WITH e AS (SELECT classroom_id, unnest(assignments) AS e, unnest(generate_series(0, len(assignments) - 1)) AS pos
      FROM classrooms WHERE len(assignments) > 0),
f AS (SELECT classroom_id, pos, e.prof_email AS prof_email, e.subject AS subject, e.video_id AS video_id, e."date" AS "date" FROM e),
latest AS (
  SELECT classroom_id, video_id, CAST(min(pos) AS INTEGER) AS first_pos,
         arg_max({'p': prof_email, 's': subject, 'd': "date"}, pos) AS last
  FROM f WHERE video_id IS NOT NULL AND video_id <> '' GROUP BY classroom_id, video_id),
la AS (SELECT classroom_id, video_id, first_pos, coalesce(last.p, 'Sconosciuto') AS prof_email, last.s AS subject,
              coalesce(last.d, '') AS "date" FROM latest),
subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cat AS (SELECT t.id AS _id, t.title, coalesce(s.subjects, ['Interdisciplinare']) AS subjects
        FROM talks t LEFT JOIN subj s ON s.id = t.id),
img AS (SELECT id, min(url) AS image FROM images GROUP BY id)
SELECT la.*, cat.title, img.image, cat.subjects
FROM la LEFT JOIN cat ON cat._id = la.video_id LEFT JOIN img ON img.id = cat._id
