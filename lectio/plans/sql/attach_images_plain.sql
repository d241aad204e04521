-- Plain left join of talks and image urls.
SELECT t.id, t.slug, t.speakers, t.title, t.url, i.url AS main_image_url
FROM talks t LEFT JOIN images i ON i.id = t.id
