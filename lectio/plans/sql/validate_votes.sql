-- One status per distinct vote seq, checked against the rating rules and the talks.
SELECT seq, talk_id, student_id, rating, CASE WHEN talk_id IS NULL OR talk_id = '' OR rating IS NULL THEN 'missing_field'
            WHEN rating < 1 OR rating > 10 THEN 'out_of_range'
            WHEN talk_id NOT IN (SELECT id FROM talks) THEN 'not_found' ELSE 'ok' END AS status
FROM (SELECT DISTINCT seq, ts, talk_id, student_id, rating FROM votes)
