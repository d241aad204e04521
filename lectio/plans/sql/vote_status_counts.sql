-- Votes per UTC day and validation status, and the redelivered raw rows of each group.
WITH c AS (SELECT seq, ts, talk_id, rating, count(*) AS copies FROM votes GROUP BY ALL)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, CASE WHEN talk_id IS NULL OR talk_id = '' OR rating IS NULL THEN 'missing_field'
            WHEN rating < 1 OR rating > 10 THEN 'out_of_range'
            WHEN talk_id NOT IN (SELECT id FROM talks) THEN 'not_found' ELSE 'ok' END AS status, count(*) AS votes,
       sum(copies - 1) AS redelivered
FROM c GROUP BY ALL
