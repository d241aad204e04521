-- Talks per unordered pair of subjects, the earlier subject first.
WITH subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cat AS (SELECT t.id AS _id, t.title, coalesce(s.subjects, ['Interdisciplinare']) AS subjects
        FROM talks t LEFT JOIN subj s ON s.id = t.id),
x AS (SELECT _id, unnest(subjects) AS s, unnest(generate_series(1, len(subjects))) AS p FROM cat)
SELECT a.s AS subject_a, b.s AS subject_b, count(*) AS talks
FROM x a JOIN x b ON a._id = b._id AND a.p < b.p
GROUP BY a.s, b.s
