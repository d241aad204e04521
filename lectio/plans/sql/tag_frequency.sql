-- Use counts of every non-null tag value and the subjects listing it.
WITH s AS (SELECT tag, list(subject ORDER BY o, subject) AS subjects
           FROM (SELECT tag, subject, min(subject_ord) AS o FROM taxonomy GROUP BY tag, subject) GROUP BY tag)
SELECT t.tag, count(*) AS "rows", count(DISTINCT t.id) AS talks, any_value(s.tag) IS NOT NULL AS mapped,
       coalesce(any_value(s.subjects), []::VARCHAR[]) AS subjects
FROM tags t LEFT JOIN s ON s.tag = t.tag WHERE t.tag IS NOT NULL GROUP BY t.tag
