-- Details with runs of space, LF, CR and tab collapsed to one space and the ends stripped.
SELECT id, trim(regexp_replace(description, '[ \n\r\t]+', ' ', 'g'), ' ') AS description, duration, publishedAt
FROM details
