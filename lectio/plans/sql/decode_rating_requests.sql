-- Typed rating requests, one per seq; bodies that are not one JSON object with a
-- string-or-null id and a number-or-null rating are malformed.
WITH raw AS (SELECT DISTINCT seq, received_at, body FROM rating_requests),
dec AS (
  SELECT seq, received_at, body,
         CASE WHEN body IS NULL OR NOT json_valid(body) THEN false
              WHEN json_type(body) <> 'OBJECT' THEN false
              ELSE coalesce(json_type(body, '$.id'), 'NULL') IN ('VARCHAR', 'NULL')
                   AND coalesce(json_type(body, '$.rating'), 'NULL') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
         END AS good
  FROM raw),
decoded AS (
  SELECT seq, received_at,
         CASE WHEN good THEN json_extract_string(body, '$.id') END AS talk_id,
         CASE WHEN good THEN CAST(json_extract(body, '$.rating') AS DOUBLE) END AS rating,
         NOT good AS malformed
  FROM dec),
val AS (
  SELECT seq, talk_id, rating,
         CASE WHEN malformed THEN 'malformed'
              WHEN talk_id IS NULL OR talk_id = '' OR rating IS NULL THEN 'missing_field'
              WHEN rating < 1 OR rating > 10 THEN 'out_of_range'
              WHEN talk_id NOT IN (SELECT id FROM talks) THEN 'not_found' ELSE 'ok' END AS status
  FROM decoded)
SELECT seq, received_at, talk_id, rating, malformed FROM decoded
