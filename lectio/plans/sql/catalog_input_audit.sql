-- Data-quality counts of the raw catalog inputs, one row per check.
WITH k AS (SELECT DISTINCT id FROM talks),
dn AS (SELECT id, count(*) AS n FROM details GROUP BY id),
im AS (SELECT id, count(*) AS n FROM images GROUP BY id),
tg AS (SELECT id, count(tag) AS n FROM tags GROUP BY id),
mp AS (SELECT DISTINCT t.id FROM tags t JOIN taxonomy x ON t.tag = x.tag),
per AS (SELECT k.id, dn.n AS dn, im.n AS im, coalesce(tg.n, 0) AS tg, mp.id IS NOT NULL AS mapped
        FROM k LEFT JOIN dn ON dn.id = k.id LEFT JOIN im ON im.id = k.id LEFT JOIN tg ON tg.id = k.id
             LEFT JOIN mp ON mp.id = k.id),
rel AS (SELECT r.id, r.slug, (r.slug IN (SELECT slug FROM talks)) AS known, s.slug AS src_slug
        FROM related r LEFT JOIN talks s ON s.id = r.id)
SELECT 'talks' AS "check", count(*) AS value FROM per
UNION ALL SELECT 'talks_without_details', count(*) FILTER (WHERE dn IS NULL) FROM per
UNION ALL SELECT 'talks_with_repeated_details', count(*) FILTER (WHERE dn > 1) FROM per
UNION ALL SELECT 'talks_without_image', count(*) FILTER (WHERE im IS NULL) FROM per
UNION ALL SELECT 'talks_with_repeated_images', count(*) FILTER (WHERE im > 1) FROM per
UNION ALL SELECT 'untagged_talks', count(*) FILTER (WHERE tg = 0) FROM per
UNION ALL SELECT 'interdisciplinary_talks', count(*) FILTER (WHERE NOT mapped) FROM per
UNION ALL SELECT 'orphan_detail_ids', count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT id FROM talks)) FROM details
UNION ALL SELECT 'related_rows', count(*) FROM rel
UNION ALL SELECT 'unresolved_related_rows', count(*) FILTER (WHERE slug IS NULL OR NOT known) FROM rel
UNION ALL SELECT 'self_links', count(*) FILTER (WHERE slug = src_slug) FROM rel
UNION ALL SELECT 'repeated_related_rows', (SELECT count(*) FROM related) - (SELECT count(*) FROM (SELECT DISTINCT id, slug FROM related))
UNION ALL SELECT 'repeated_tag_rows', (SELECT count(*) FROM tags) - (SELECT count(*) FROM (SELECT DISTINCT id, tag FROM tags))
