-- Subjects per talk in taxonomy order with the fallback subject; distinct mapped tag values.
WITH m AS (SELECT t.id, t.tag, x.subject, x.subject_ord FROM tags t JOIN taxonomy x ON t.tag = x.tag),
subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT id, subject, min(subject_ord) AS o FROM m GROUP BY id, subject) GROUP BY id),
mt AS (SELECT id, count(DISTINCT tag) AS matched_tags FROM m GROUP BY id)
SELECT k.id, coalesce(subj.subjects, ['Interdisciplinare']) AS subjects, coalesce(mt.matched_tags, 0) AS matched_tags
FROM (SELECT DISTINCT id FROM talks) k LEFT JOIN subj ON subj.id = k.id LEFT JOIN mt ON mt.id = k.id
