-- Plain left join of talks and cleaned details.
SELECT t.id, t.slug, t.speakers, t.title, t.url,
       trim(regexp_replace(d.description, '[ \n\r\t]+', ' ', 'g'), ' ') AS description, d.duration, d.publishedAt
FROM talks t LEFT JOIN details d ON d.id = t.id
