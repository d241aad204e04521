-- Related links resolving to each talk, and their distinct sources.
SELECT t.id, count(r.id) AS in_links, count(DISTINCT r.id) AS sources
FROM talks t LEFT JOIN related r ON r.slug = t.slug GROUP BY t.id
