-- Vote-log mean and count for every talk, zero for talks without accepted votes.
WITH acc AS (SELECT DISTINCT seq, ts, talk_id, student_id, rating FROM votes
        WHERE talk_id IS NOT NULL AND talk_id <> '' AND rating IS NOT NULL AND rating >= 1 AND rating <= 10),
s AS (SELECT talk_id, CASE WHEN (sum(rating) / count(*)) * 4 = floor((sum(rating) / count(*)) * 4) THEN round(sum(rating) / count(*), 1) ELSE printf('%.1f', sum(rating) / count(*))::DOUBLE END AS avg_rating, count(*) AS total_votes FROM acc GROUP BY talk_id)
SELECT k.id AS talk_id, coalesce(s.avg_rating, 0.0) AS avg_rating, coalesce(s.total_votes, 0) AS total_votes
FROM (SELECT DISTINCT id FROM talks) k LEFT JOIN s ON s.talk_id = k.id
