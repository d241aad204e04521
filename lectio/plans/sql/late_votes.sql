-- Votes whose time is behind the greatest time of any vote with a smaller seq.
WITH d AS (SELECT DISTINCT seq, ts, talk_id FROM votes),
m AS (SELECT seq, ts, talk_id, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d)
SELECT seq, ts, talk_id, epoch_us(prev) - epoch_us(ts) AS lateness_us FROM m WHERE ts < prev
