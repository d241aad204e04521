-- Subjects of the talks carrying each unmapped tag, ranked by their share of the subject's talks.
WITH has AS (SELECT DISTINCT k.id, x.subject FROM talks k JOIN tags t ON t.id = k.id JOIN taxonomy x ON x.tag = t.tag),
carried AS (SELECT DISTINCT t.id, t.tag FROM tags t JOIN talks k ON k.id = t.id
            WHERE t.tag IS NOT NULL AND t.tag NOT IN (SELECT tag FROM taxonomy)),
per_tag AS (SELECT tag, count(*) FILTER (WHERE id NOT IN (SELECT id FROM has)) AS fallback_talks FROM carried GROUP BY tag),
total AS (SELECT subject, count(*) AS n FROM has GROUP BY subject),
ords AS (SELECT subject, min(subject_ord) AS o FROM taxonomy GROUP BY subject),
both_ AS (SELECT tag, subject, count(*) AS talks FROM carried JOIN has USING (id) GROUP BY tag, subject),
ranked AS (SELECT tag, subject, talks, talks / n AS share, row_number() OVER (PARTITION BY tag ORDER BY talks / n DESC, o) AS rank
           FROM both_ JOIN total USING (subject) JOIN ords USING (subject))
SELECT p.tag, CAST(r.rank AS INTEGER) AS rank, r.subject, r.talks, r.share, p.fallback_talks
FROM per_tag p LEFT JOIN ranked r ON r.tag = p.tag
