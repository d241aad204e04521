-- Per class and given talk, the class's students and those with an accepted vote on the talk.
WITH members AS (SELECT DISTINCT classroom_id, email FROM (SELECT classroom_id, unnest(students) AS email FROM classrooms) WHERE email <> ''),
given AS (SELECT DISTINCT classroom_id, talk_id FROM (
  SELECT classroom_id, unnest(assigned_talks) AS talk_id FROM classrooms
  UNION ALL SELECT classroom_id, a.video_id FROM (SELECT classroom_id, unnest(assignments) AS a FROM classrooms)) WHERE talk_id <> ''),
voted AS (SELECT DISTINCT s.email, v.talk_id FROM votes v JOIN student_accounts s ON s.student_id = v.student_id
          WHERE v.rating >= 1 AND v.rating <= 10)
SELECT g.classroom_id, g.talk_id, count(m.email) AS students, count(v.email) AS voters
FROM given g LEFT JOIN members m ON m.classroom_id = g.classroom_id
LEFT JOIN voted v ON v.email = m.email AND v.talk_id = g.talk_id
GROUP BY g.classroom_id, g.talk_id
