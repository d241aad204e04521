-- One row per (subject, talk) of the catalog, the fallback subject included.
WITH subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cat AS (SELECT t.id AS _id, t.title, coalesce(s.subjects, ['Interdisciplinare']) AS subjects
        FROM talks t LEFT JOIN subj s ON s.id = t.id),
d AS (
  SELECT id, min(trim(regexp_replace(description, '[ \n\r\t]+', ' ', 'g'), ' ')) AS description,
         min(duration) AS duration FROM details GROUP BY id)
SELECT unnest(c.subjects) AS subject, c._id, c.title, d.description, d.duration
FROM cat c LEFT JOIN d ON d.id = c._id
