-- Video ids of every class history in array order, empty ones dropped.
SELECT classroom_id, name,
       list_filter(list_transform(coalesce(assignments, []::STRUCT(prof_email VARCHAR, subject VARCHAR, video_id VARCHAR, "date" VARCHAR)[]), lambda a: a.video_id),
                   lambda x: x IS NOT NULL AND x <> '') AS video_ids
FROM classrooms
