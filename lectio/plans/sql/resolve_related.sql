-- Every related link paired with every talk holding its target slug, with the target's card fields.
WITH img AS (SELECT id, min(url) AS image_url FROM images GROUP BY id)
SELECT r.id AS source_id, r.slug, t.id AS target_id, t.title, t.url, t.speakers AS speaker, img.image_url
FROM related r JOIN talks t ON r.slug = t.slug LEFT JOIN img ON img.id = t.id
