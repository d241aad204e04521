-- Typed assignment requests, one per seq; any of the five fields holding a non-string value,
-- or a body that is not one JSON object, makes the request malformed.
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
  FROM dec)
SELECT * FROM decoded
