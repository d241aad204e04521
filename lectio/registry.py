"""Every named query of the engine, as ``name -> function(spark, tables_dir, **params)``."""

from __future__ import annotations

from lectio.plans import catalog, classrooms, ratings, recommend, votes

QUERIES = {
    # catalog
    "build_catalog": catalog.build_catalog,
    "build_rated_catalog": catalog.build_rated_catalog,
    "seed_ratings": catalog.seed_ratings,
    "clean_descriptions": catalog.clean_descriptions,
    "talk_tag_lists": catalog.talk_tag_lists,
    "classify_subjects": catalog.classify_subjects,
    "unmapped_tags": catalog.unmapped_tags,
    "count_unmapped_tags": catalog.count_unmapped_tags,
    "resolve_related": catalog.resolve_related,
    "related_lists": catalog.related_lists,
    "related_cards": catalog.related_cards,
    "shape_catalog": catalog.shape_catalog,
    "attach_details_plain": catalog.attach_details_plain,
    "attach_images_plain": catalog.attach_images_plain,
    "export_catalog_json": catalog.export_catalog_json,
    "catalog_input_audit": catalog.catalog_input_audit,
    "duplicate_input_keys": catalog.duplicate_input_keys,
    "unresolved_related_slugs": catalog.unresolved_related_slugs,
    "tag_frequency": catalog.tag_frequency,
    "subject_talks": catalog.subject_talks,
    "subject_talk_counts": catalog.subject_talk_counts,
    "subject_cooccurrence": catalog.subject_cooccurrence,
    "talk_cards": catalog.talk_cards,
    "talk_detail_view": catalog.talk_detail_view,
    "suggest_subjects": catalog.suggest_subjects,
    "propose_tag_subjects": catalog.propose_tag_subjects,
    # recommendation
    "watch_next": recommend.watch_next,
    "related_candidates": recommend.related_candidates,
    "pair_overlap_scores": recommend.pair_overlap_scores,
    "rank_candidates": recommend.rank_candidates,
    "export_watch_next_json": recommend.export_watch_next_json,
    "watch_next_from_vote_log": recommend.watch_next_from_vote_log,
    "watch_next_after_ratings": recommend.watch_next_after_ratings,
    "answer_watch_next": recommend.answer_watch_next,
    "recommend_for_classes": recommend.recommend_for_classes,
    "recommendation_reach": recommend.recommendation_reach,
    "recommendation_coverage": recommend.recommendation_coverage,
    "related_in_degree": recommend.related_in_degree,
    "related_clusters": recommend.related_clusters,
    # rating endpoint
    "decode_rating_requests": ratings.decode_rating_requests,
    "validate_rating_requests": ratings.validate_rating_requests,
    "fold_ratings": ratings.fold_ratings,
    "rating_receipts": ratings.rating_receipts,
    "update_ratings": ratings.update_ratings,
    "submit_ratings": ratings.submit_ratings,
    "talk_stats": ratings.talk_stats,
    "rating_system_gap": ratings.rating_system_gap,
    # vote log
    "validate_votes": votes.validate_votes,
    "rating_summary": votes.rating_summary,
    "running_rating_summary": votes.running_rating_summary,
    "record_votes": votes.record_votes,
    "talk_vote_stats": votes.talk_vote_stats,
    "daily_vote_summary": votes.daily_vote_summary,
    "repeat_voters": votes.repeat_voters,
    "talks_voted_together": votes.talks_voted_together,
    "student_activity": votes.student_activity,
    "top_rated_by_subject": votes.top_rated_by_subject,
    "vote_status_counts": votes.vote_status_counts,
    "late_votes": votes.late_votes,
    "approx_distinct_voters": votes.approx_distinct_voters,
    "approx_rating_quantiles": votes.approx_rating_quantiles,
    "approx_top_voted_talks": votes.approx_top_voted_talks,
    "subject_vote_summary": votes.subject_vote_summary,
    "subject_rating_trends": votes.subject_rating_trends,
    # classrooms
    "decode_assignment_requests": classrooms.decode_assignment_requests,
    "validate_assignments": classrooms.validate_assignments,
    "append_assignments": classrooms.append_assignments,
    "assign_videos": classrooms.assign_videos,
    "assign_classroom_talks": classrooms.assign_classroom_talks,
    "add_assigned_talks": classrooms.add_assigned_talks,
    "count_assigned": classrooms.count_assigned,
    "latest_assignments": classrooms.latest_assignments,
    "classroom_video_ids": classrooms.classroom_video_ids,
    "lookup_classrooms": classrooms.lookup_classrooms,
    "unknown_assigned_videos": classrooms.unknown_assigned_videos,
    "classroom_subject_mix": classrooms.classroom_subject_mix,
    "professor_activity": classrooms.professor_activity,
    "classroom_watch_progress": classrooms.classroom_watch_progress,
    "student_assignment_cards": classrooms.student_assignment_cards,
}
