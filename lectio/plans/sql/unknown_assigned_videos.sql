-- Assigned video ids (history entries or talk list) that are no talk.
WITH e AS (SELECT classroom_id, unnest(assignments) AS e, unnest(generate_series(0, len(assignments) - 1)) AS pos
      FROM classrooms WHERE len(assignments) > 0),
f AS (SELECT classroom_id, pos, e.prof_email AS prof_email, e.subject AS subject, e.video_id AS video_id, e."date" AS "date" FROM e),
l AS (SELECT DISTINCT classroom_id, unnest(assigned_talks) AS video_id FROM classrooms),
b AS (SELECT classroom_id, video_id, 1 AS in_a, false AS in_t FROM f
      UNION ALL SELECT classroom_id, video_id, 0, true FROM l)
SELECT classroom_id, video_id, sum(in_a) AS in_assignments, bool_or(in_t) AS in_assigned_talks
FROM b WHERE video_id IS NOT NULL AND video_id <> '' AND video_id NOT IN (SELECT id FROM talks)
GROUP BY classroom_id, video_id
