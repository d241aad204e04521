-- The ten best talks of every subject by the rounded vote-log mean.
WITH acc AS (SELECT DISTINCT seq, ts, talk_id, student_id, rating FROM votes
        WHERE talk_id IS NOT NULL AND talk_id <> '' AND rating IS NOT NULL AND rating >= 1 AND rating <= 10),
subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cat AS (SELECT t.id AS _id, t.title, coalesce(s.subjects, ['Interdisciplinare']) AS subjects
        FROM talks t LEFT JOIN subj s ON s.id = t.id),
s AS (SELECT talk_id, CASE WHEN (sum(rating) / count(*)) * 4 = floor((sum(rating) / count(*)) * 4) THEN round(sum(rating) / count(*), 1) ELSE printf('%.1f', sum(rating) / count(*))::DOUBLE END AS avg_rating, count(*) AS total_votes FROM acc GROUP BY talk_id),
x AS (SELECT unnest(c.subjects) AS subject, c._id, c.title, s.avg_rating, s.total_votes
      FROM cat c JOIN s ON s.talk_id = c._id),
r AS (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY avg_rating DESC, total_votes DESC, _id) AS rk FROM x)
SELECT subject, CAST(rk AS INTEGER) AS rank, _id AS talk_id, title, avg_rating, total_votes FROM r WHERE rk <= 10
