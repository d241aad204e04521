-- Catalog talks per subject, every taxonomy subject and the fallback listed.
WITH subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cat AS (SELECT t.id AS _id, t.title, coalesce(s.subjects, ['Interdisciplinare']) AS subjects
        FROM talks t LEFT JOIN subj s ON s.id = t.id),
counts AS (SELECT subject, count(*) AS talks FROM (SELECT unnest(subjects) AS subject FROM cat) GROUP BY subject),
names AS (SELECT subject, min(subject_ord) AS subject_ord FROM taxonomy GROUP BY subject
          UNION ALL SELECT 'Interdisciplinare', NULL)
SELECT n.subject, CAST(n.subject_ord AS INTEGER) AS subject_ord, coalesce(c.talks, 0) AS talks
FROM names n LEFT JOIN counts c ON c.subject = n.subject
