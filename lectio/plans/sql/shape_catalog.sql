-- One row per talk with the least non-null cleaned detail values and image url.
WITH d AS (
  SELECT id, min(trim(regexp_replace(description, '[ \n\r\t]+', ' ', 'g'), ' ')) AS description,
         min(duration) AS duration, min(publishedAt) AS publishedAt
  FROM details GROUP BY id),
img AS (SELECT id, min(url) AS main_image_url FROM images GROUP BY id)
SELECT t.id AS _id, t.slug, t.speakers, t.title, t.url, d.description, d.duration, d.publishedAt, img.main_image_url
FROM talks t LEFT JOIN d ON d.id = t.id LEFT JOIN img ON img.id = t.id
