-- Sorted tag list per talk, repeats kept; [] when a talk has only null tags, null without rows.
WITH tl AS (
  SELECT id, coalesce(list_sort(list(tag) FILTER (WHERE tag IS NOT NULL)), []::VARCHAR[]) AS tags
  FROM tags GROUP BY id)
SELECT k.id, tl.tags, CAST(coalesce(len(tl.tags), 0) AS INTEGER) AS tag_count
FROM (SELECT DISTINCT id FROM talks) k LEFT JOIN tl ON tl.id = k.id
