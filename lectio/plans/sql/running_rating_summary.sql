-- After every accepted vote, the talk's rounded log mean and count so far.
WITH acc AS (SELECT DISTINCT seq, ts, talk_id, student_id, rating FROM votes
        WHERE talk_id IS NOT NULL AND talk_id <> '' AND rating IS NOT NULL AND rating >= 1 AND rating <= 10),
run AS (SELECT seq, talk_id,
               sum(rating) OVER (PARTITION BY talk_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
               count(*) OVER (PARTITION BY talk_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
        FROM acc)
SELECT seq, talk_id, CASE WHEN (s / n) * 4 = floor((s / n) * 4) THEN round(s / n, 1) ELSE printf('%.1f', s / n)::DOUBLE END AS avg_rating, n AS total_votes FROM run
