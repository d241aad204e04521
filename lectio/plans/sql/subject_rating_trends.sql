-- Per UTC month and subject: talks voted, accepted votes and their plain mean.
WITH subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cat AS (SELECT t.id AS _id, t.title, coalesce(s.subjects, ['Interdisciplinare']) AS subjects
        FROM talks t LEFT JOIN subj s ON s.id = t.id),
acc AS (SELECT DISTINCT seq, ts, talk_id, rating FROM votes
        WHERE talk_id IS NOT NULL AND talk_id <> '' AND rating IS NOT NULL AND rating >= 1 AND rating <= 10),
x AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', a.ts) AS DATE)) AS DATE) AS month,
             unnest(c.subjects) AS subject, a.talk_id, a.rating
      FROM acc a JOIN cat c ON c._id = a.talk_id)
SELECT month, subject, count(DISTINCT talk_id) AS talks, count(*) AS votes, sum(rating) / count(*) AS avg_rating
FROM x GROUP BY month, subject
