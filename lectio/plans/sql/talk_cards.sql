-- Card view of every talk with display defaults.
WITH subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cat AS (SELECT t.id AS _id, t.title, coalesce(s.subjects, ['Interdisciplinare']) AS subjects
        FROM talks t LEFT JOIN subj s ON s.id = t.id),
img AS (SELECT id, min(url) AS image FROM images GROUP BY id)
SELECT c._id AS id, coalesce(c.title, '') AS title, img.image, c.subjects
FROM cat c LEFT JOIN img ON img.id = c._id
