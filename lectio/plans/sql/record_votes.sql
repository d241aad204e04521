-- One outcome per distinct vote seq, with the running mean and count for accepted votes.
WITH acc AS (SELECT DISTINCT seq, ts, talk_id, student_id, rating FROM votes
        WHERE talk_id IS NOT NULL AND talk_id <> '' AND rating IS NOT NULL AND rating >= 1 AND rating <= 10),
run AS (SELECT seq, sum(rating) OVER w AS s, count(*) OVER w AS n FROM acc
        WINDOW w AS (PARTITION BY talk_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT DISTINCT seq, talk_id, rating FROM votes)
SELECT d.seq, d.talk_id,
       CASE WHEN d.talk_id IS NULL OR d.talk_id = '' OR d.rating IS NULL THEN 'missing_field'
            WHEN d.rating < 1 OR d.rating > 10 THEN 'out_of_range' ELSE 'ok' END AS status,
       CASE WHEN (run.s / run.n) * 4 = floor((run.s / run.n) * 4) THEN round(run.s / run.n, 1) ELSE printf('%.1f', run.s / run.n)::DOUBLE END AS avg_rating, run.n AS total_votes
FROM d LEFT JOIN run ON run.seq = d.seq
