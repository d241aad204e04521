-- Per student: accepted votes, distinct talks, unrounded mean and first and last vote time.
WITH acc AS (SELECT DISTINCT seq, ts, talk_id, student_id, rating FROM votes
        WHERE talk_id IS NOT NULL AND talk_id <> '' AND rating IS NOT NULL AND rating >= 1 AND rating <= 10)
SELECT student_id, count(*) AS votes, count(DISTINCT talk_id) AS talks, avg(rating) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM acc WHERE student_id IS NOT NULL GROUP BY student_id
