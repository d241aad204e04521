-- One outcome per assignment request, with the position of each accepted entry in its class history.
WITH raw AS (SELECT DISTINCT seq, received_at, body FROM assignment_requests),
dec AS (
  SELECT seq, received_at, body,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN false
              WHEN json_type(body) <> 'OBJECT' THEN false
              ELSE coalesce(json_type(body, '$.class_name'), 'NULL') IN ('VARCHAR', 'NULL')
                   AND coalesce(json_type(body, '$.prof_email'), 'NULL') IN ('VARCHAR', 'NULL')
                   AND coalesce(json_type(body, '$.subject'), 'NULL') IN ('VARCHAR', 'NULL')
                   AND coalesce(json_type(body, '$.video_id'), 'NULL') IN ('VARCHAR', 'NULL')
                   AND coalesce(json_type(body, '$.date'), 'NULL') IN ('VARCHAR', 'NULL')
         END AS good
  FROM raw),
decoded AS (
  SELECT seq, received_at,
         CASE WHEN good THEN json_extract_string(body, '$.class_name') END AS class_name,
         CASE WHEN good THEN json_extract_string(body, '$.prof_email') END AS prof_email,
         CASE WHEN good THEN json_extract_string(body, '$.subject') END AS subject,
         CASE WHEN good THEN json_extract_string(body, '$.video_id') END AS video_id,
         CASE WHEN good THEN json_extract_string(body, '$.date') END AS date,
         CASE WHEN good THEN json_type(body, '$.date') IS NULL END AS date_absent,
         NOT good AS malformed
  FROM dec),
names AS (SELECT name, min(classroom_id) AS cid FROM classrooms WHERE name IS NOT NULL GROUP BY name),
t AS (SELECT seq, class_name, regexp_replace(prof_email, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS prof_email, regexp_replace(subject, '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS subject, video_id,
             CASE WHEN date_absent THEN '2026-01-06' ELSE regexp_replace("date", '^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS "date", malformed
      FROM decoded),
val AS (
  SELECT t.*, n.cid,
         CASE WHEN malformed THEN 'malformed'
              WHEN class_name IS NULL OR class_name = '' OR video_id IS NULL OR video_id = ''
                   OR prof_email IS NULL OR prof_email = '' THEN 'missing_field'
              WHEN n.cid IS NULL THEN 'not_found' ELSE 'ok' END AS status
  FROM t LEFT JOIN names n ON n.name = t.class_name),
idx AS (SELECT v.seq, coalesce(len(c.assignments), 0) + row_number() OVER (PARTITION BY v.cid ORDER BY v.seq) - 1 AS entry_index
        FROM val v JOIN classrooms c ON c.classroom_id = v.cid WHERE v.status = 'ok')
SELECT v.seq, v.status, CASE WHEN v.status = 'ok' THEN v.cid END AS classroom_id, CAST(idx.entry_index AS INTEGER) AS entry_index
FROM val v LEFT JOIN idx ON idx.seq = v.seq
