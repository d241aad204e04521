-- Distinct non-empty video ids in every class history.
SELECT classroom_id, name,
       CAST(len(list_distinct(list_filter(list_transform(coalesce(assignments, []::STRUCT(prof_email VARCHAR, subject VARCHAR, video_id VARCHAR, "date" VARCHAR)[]), lambda a: a.video_id),
                                          lambda x: x IS NOT NULL AND x <> ''))) AS INTEGER) AS assigned_videos
FROM classrooms
