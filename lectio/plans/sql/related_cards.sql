-- Plain-join card lookup keyed by the talk's slug, one card per image row.
SELECT t.slug AS ref_slug,
       struct_pack(id := t.id, title := t.title, slug := t.slug, url := t.url, speaker := t.speakers,
                   image_url := i.url) AS card
FROM talks t LEFT JOIN images i ON i.id = t.id
