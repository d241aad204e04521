-- Class talk lists extended by newly added talks in order of their first accepted request.
WITH r AS (SELECT DISTINCT seq, classroom_id, talk_id FROM classroom_talk_requests),
st AS (SELECT r.seq, r.classroom_id, r.talk_id, coalesce(c.assigned_talks, []::VARCHAR[]) AS existing,
              CASE WHEN c.classroom_id IS NULL THEN 'not_found'
                   WHEN r.talk_id IS NULL OR r.talk_id = '' THEN 'missing_field' ELSE 'ok' END AS status
       FROM r LEFT JOIN classrooms c ON c.classroom_id = r.classroom_id),
firsts AS (SELECT classroom_id, talk_id, min(seq) AS fs FROM st WHERE status = 'ok' GROUP BY ALL),
outc AS (SELECT st.seq, st.classroom_id, st.talk_id, st.status,
                CASE WHEN st.status = 'ok' THEN st.seq = f.fs AND NOT list_contains(st.existing, st.talk_id) END AS added
         FROM st LEFT JOIN firsts f ON f.classroom_id = st.classroom_id AND f.talk_id = st.talk_id),
a AS (SELECT classroom_id, list(talk_id ORDER BY seq) AS new FROM outc WHERE added GROUP BY classroom_id)
SELECT c.classroom_id, c.name, list_concat(coalesce(c.assigned_talks, []::VARCHAR[]), coalesce(a.new, []::VARCHAR[])) AS assigned_talks,
       CAST(coalesce(len(a.new), 0) AS INTEGER) AS talks_added
FROM classrooms c LEFT JOIN a ON a.classroom_id = c.classroom_id
