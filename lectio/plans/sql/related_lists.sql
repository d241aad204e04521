-- Sorted card list per source id (fields in order, nulls first), repeats kept.
WITH img AS (SELECT id, min(url) AS image_url FROM images GROUP BY id)
SELECT r.id,
       list(struct_pack(id := t.id, title := t.title, slug := t.slug, url := t.url, speaker := t.speakers,
                        image_url := img.image_url)
            ORDER BY t.id NULLS FIRST, t.title NULLS FIRST, t.slug NULLS FIRST, t.url NULLS FIRST,
                     t.speakers NULLS FIRST, img.image_url NULLS FIRST) AS cards,
       CAST(count(*) AS INTEGER) AS card_count
FROM related r JOIN talks t ON r.slug = t.slug LEFT JOIN img ON img.id = t.id
GROUP BY r.id
