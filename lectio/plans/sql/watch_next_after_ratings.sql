-- Watch-next lists ranked with the means after folding the accepted rating requests.
WITH RECURSIVE img AS (SELECT id, min(url) AS image_url FROM images GROUP BY id),
tl AS (SELECT id, coalesce(list_sort(list(tag) FILTER (WHERE tag IS NOT NULL)), []::VARCHAR[]) AS tags FROM tags GROUP BY id),
subj AS (
  SELECT id, list(subject ORDER BY o, subject) AS subjects
  FROM (SELECT t.id, x.subject, min(x.subject_ord) AS o FROM tags t JOIN taxonomy x ON t.tag = x.tag GROUP BY t.id, x.subject)
  GROUP BY id),
seed AS (
  SELECT id,
         round(CAST(CAST(9 * (('0x' || substr(md5('0:avg_rating:' || id), 1, 8))::BIGINT / 4294967296.0::DOUBLE) + 1
                         AS VARCHAR) AS DECIMAL(38, 17)), 1)::DOUBLE AS avg_rating,
         CAST(floor(51 * (('0x' || substr(md5('0:num_votes:' || id), 1, 8))::BIGINT / 4294967296.0::DOUBLE))
              AS BIGINT) AS num_votes
  FROM (SELECT DISTINCT id FROM talks)),
base AS (SELECT t.id, t.title, t.speakers, img.image_url AS image, tl.tags,
                coalesce(subj.subjects, ['Interdisciplinare']) AS subjects, seed.avg_rating
         FROM talks t LEFT JOIN img ON img.id = t.id LEFT JOIN tl ON tl.id = t.id LEFT JOIN subj ON subj.id = t.id
              LEFT JOIN seed ON seed.id = t.id),
pairs AS (SELECT r.id AS source_id, t.id AS id, count(*) AS links
          FROM related r JOIN talks t ON r.slug = t.slug WHERE r.id IN (SELECT id FROM talks) GROUP BY ALL),
raw AS (SELECT DISTINCT seq, received_at, body FROM rating_requests),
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
  FROM decoded),
steps AS (SELECT talk_id, seq, rating, row_number() OVER (PARTITION BY talk_id ORDER BY seq) AS k
          FROM val WHERE status = 'ok'),
fold(talk_id, k, seq, old_avg, avg, n) AS (
  SELECT s.id, 0, NULL::BIGINT, NULL::DOUBLE, s.avg_rating, s.num_votes
  FROM seed s WHERE s.id IN (SELECT talk_id FROM steps)
  UNION ALL
  SELECT f.talk_id, f.k + 1, st.seq, f.avg, printf('%.1f', (f.avg * f.n + st.rating) / (f.n + 1))::DOUBLE, f.n + 1
  FROM fold f JOIN steps st ON st.talk_id = f.talk_id AND st.k = f.k + 1),
finals AS (
  SELECT f.talk_id AS id, s.avg_rating AS start_avg, s.num_votes AS start_votes, f.avg AS avg_rating,
         f.n AS num_votes, f.k AS applied
  FROM fold f JOIN seed s ON s.id = f.talk_id
  WHERE f.k = (SELECT max(k) FROM steps WHERE steps.talk_id = f.talk_id)),
feat2 AS (SELECT b.id, b.title, b.speakers, b.image, b.tags, b.subjects, coalesce(f.avg_rating, b.avg_rating) AS avg_rating
          FROM base b LEFT JOIN finals f ON f.id = b.id),
scored AS (
  SELECT p.source_id, p.id, c.title, c.speakers AS speaker, c.image, c.subjects, coalesce(c.avg_rating, 0.0) AS rating,
         len(list_distinct(list_filter(s.subjects, lambda x: list_contains(c.subjects, x)))) AS subject_match,
         len(list_distinct(list_filter(coalesce(s.tags, []::VARCHAR[]), lambda x: list_contains(coalesce(c.tags, []::VARCHAR[]), x)))) AS tag_match,
         list_filter(s.subjects, lambda x: list_contains(c.subjects, x)) AS shared
  FROM pairs p JOIN feat2 s ON s.id = p.source_id JOIN feat2 c ON c.id = p.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY subject_match DESC, rating DESC, tag_match DESC, id) AS rk
           FROM scored),
wn AS (SELECT source_id, CAST(rk AS INTEGER) AS rank, id, title, speaker, image, subjects, rating,
              {'subject_match': CAST(subject_match AS INTEGER), 'tag_match': CAST(tag_match AS INTEGER)} AS scores,
              CASE WHEN subject_match > 0 THEN 'Scelto perché affine a ' || shared[1] ELSE 'Consigliato dalla community' END AS reason
       FROM ranked WHERE rk <= 6)
SELECT * FROM wn
