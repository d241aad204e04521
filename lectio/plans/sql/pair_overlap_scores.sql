-- Shared subjects and tags of every talk and related-talk pair.
WITH img AS (SELECT id, min(url) AS image_url FROM images GROUP BY id),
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
scored AS (
  SELECT p.source_id, p.id, c.title, c.speakers AS speaker, c.image, c.subjects, coalesce(c.avg_rating, 0.0) AS rating,
         len(list_distinct(list_filter(s.subjects, lambda x: list_contains(c.subjects, x)))) AS subject_match,
         len(list_distinct(list_filter(coalesce(s.tags, []::VARCHAR[]), lambda x: list_contains(coalesce(c.tags, []::VARCHAR[]), x)))) AS tag_match,
         list_filter(s.subjects, lambda x: list_contains(c.subjects, x)) AS shared
  FROM pairs p JOIN base s ON s.id = p.source_id JOIN base c ON c.id = p.id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY subject_match DESC, rating DESC, tag_match DESC, id) AS rk
           FROM scored),
wn AS (SELECT source_id, CAST(rk AS INTEGER) AS rank, id, title, speaker, image, subjects, rating,
              {'subject_match': CAST(subject_match AS INTEGER), 'tag_match': CAST(tag_match AS INTEGER)} AS scores,
              CASE WHEN subject_match > 0 THEN 'Scelto perché affine a ' || shared[1] ELSE 'Consigliato dalla community' END AS reason
       FROM ranked WHERE rk <= 6)
SELECT source_id, id, CAST(subject_match AS INTEGER) AS subject_match, CAST(tag_match AS INTEGER) AS tag_match,
       shared AS shared_subjects
FROM scored
