-- Per talk, distinct queries finding it by id and by subject.
WITH subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cat AS (SELECT t.id AS _id, t.title, coalesce(s.subjects, ['Interdisciplinare']) AS subjects
        FROM talks t LEFT JOIN subj s ON s.id = t.id),
q AS (SELECT DISTINCT seq, regexp_replace(query, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS query FROM search_queries),
cls AS (SELECT seq, query,
               CASE WHEN query IS NULL OR query = '' THEN 'empty'
                    WHEN regexp_full_match(query, '[0-9]+') THEN 'id' ELSE 'subject' END AS kind FROM q),
by_id AS (SELECT c.seq, c.query, c.kind, t._id AS talk_id, t.title, t.subjects
          FROM cls c LEFT JOIN cat t ON t._id = c.query WHERE c.kind = 'id'),
idx AS (SELECT unnest(subjects) AS subject, _id, title, subjects FROM cat),
by_subject AS (SELECT c.seq, c.query, c.kind, i._id AS talk_id, i.title, i.subjects
               FROM cls c LEFT JOIN idx i ON i.subject = c.query WHERE c.kind = 'subject'),
res AS (SELECT seq, query, kind, CASE WHEN talk_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
               talk_id, title, subjects
        FROM (SELECT * FROM by_id UNION ALL SELECT * FROM by_subject))
SELECT talk_id, count(DISTINCT seq) FILTER (WHERE kind = 'id') AS id_hits,
       count(DISTINCT seq) FILTER (WHERE kind = 'subject') AS subject_hits,
       count(DISTINCT seq) FILTER (WHERE kind = 'id') + count(DISTINCT seq) FILTER (WHERE kind = 'subject') AS hits
FROM res WHERE status = 'ok' GROUP BY talk_id
