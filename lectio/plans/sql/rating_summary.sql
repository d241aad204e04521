-- Per talk: the vote-log mean rounded half up on the binary value, and the vote count.
WITH acc AS (SELECT DISTINCT seq, ts, talk_id, student_id, rating FROM votes
        WHERE talk_id IS NOT NULL AND talk_id <> '' AND rating IS NOT NULL AND rating >= 1 AND rating <= 10)
SELECT talk_id, CASE WHEN (sum(rating) / count(*)) * 4 = floor((sum(rating) / count(*)) * 4) THEN round(sum(rating) / count(*), 1) ELSE printf('%.1f', sum(rating) / count(*))::DOUBLE END AS avg_rating, count(*) AS total_votes
FROM acc GROUP BY talk_id
