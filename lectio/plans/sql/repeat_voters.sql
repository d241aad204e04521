-- Students who voted the same talk at least twice, with their ratings in seq order.
WITH acc AS (SELECT DISTINCT seq, ts, talk_id, student_id, rating FROM votes
        WHERE talk_id IS NOT NULL AND talk_id <> '' AND rating IS NOT NULL AND rating >= 1 AND rating <= 10)
SELECT talk_id, student_id, count(*) AS votes, min(seq) AS first_seq, max(seq) AS last_seq,
       list(rating ORDER BY seq) AS ratings
FROM acc WHERE student_id IS NOT NULL GROUP BY talk_id, student_id HAVING count(*) >= 2
