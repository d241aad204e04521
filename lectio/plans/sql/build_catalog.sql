-- The nested catalog: one document per talk with details, image, tags, subjects and related cards.
WITH d AS (
  SELECT id, min(trim(regexp_replace(description, '[ \n\r\t]+', ' ', 'g'), ' ')) AS description,
         min(duration) AS duration, min(publishedAt) AS publishedAt
  FROM details GROUP BY id),
img AS (SELECT id, min(url) AS image_url FROM images GROUP BY id),
tl AS (
  SELECT id, coalesce(list_sort(list(tag) FILTER (WHERE tag IS NOT NULL)), []::VARCHAR[]) AS tags
  FROM tags GROUP BY id),
subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag
        GROUP BY t.id, x.subject)
  GROUP BY id),
cards AS (
  SELECT r.id,
         list(struct_pack(id := t.id, title := t.title, slug := t.slug, url := t.url, speaker := t.speakers,
                          image_url := img.image_url)
              ORDER BY t.id NULLS FIRST, t.title NULLS FIRST, t.slug NULLS FIRST, t.url NULLS FIRST,
                       t.speakers NULLS FIRST, img.image_url NULLS FIRST) AS related_videos_data
  FROM related r JOIN talks t ON r.slug = t.slug LEFT JOIN img ON img.id = t.id
  GROUP BY r.id)
SELECT t.id AS _id, t.slug, t.speakers, t.title, t.url, d.description, d.duration, d.publishedAt,
       img.image_url AS main_image_url, tl.tags, coalesce(subj.subjects, ['Interdisciplinare']) AS subjects,
       cards.related_videos_data
FROM talks t LEFT JOIN d ON d.id = t.id LEFT JOIN img ON img.id = t.id LEFT JOIN tl ON tl.id = t.id
     LEFT JOIN subj ON subj.id = t.id LEFT JOIN cards ON cards.id = t.id
