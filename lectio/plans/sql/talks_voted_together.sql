-- For every talk, the six others with the largest share of common voters.
WITH voters AS (
  SELECT DISTINCT talk_id, student_id FROM votes
  WHERE talk_id <> '' AND student_id <> '' AND rating BETWEEN 1 AND 10 AND talk_id IN (SELECT id FROM talks)),
sizes AS (SELECT talk_id, count(*) AS n FROM voters GROUP BY talk_id),
pairs AS (
  SELECT a.talk_id, b.talk_id AS other_id, count(*) AS shared
  FROM voters a JOIN voters b ON a.student_id = b.student_id AND a.talk_id <> b.talk_id
  GROUP BY ALL),
scored AS (
  SELECT p.talk_id, p.other_id, p.shared, p.shared / (x.n + y.n - p.shared) AS similarity
  FROM pairs p JOIN sizes x ON x.talk_id = p.talk_id JOIN sizes y ON y.talk_id = p.other_id)
SELECT talk_id, CAST(row_number() OVER (PARTITION BY talk_id ORDER BY similarity DESC, other_id) AS INTEGER) AS rank,
       other_id, shared, similarity
FROM scored QUALIFY rank <= 6
