"""Classroom queries: assignment requests, assigned-talk lists and class views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.operators import catalog as cat
from lectio.operators import classrooms as cr
from lectio.operators.common import cut_lineage
from lectio.operators.segments import DEFAULT_SPAN
from lectio.operators.votes import accepted_votes
from lectio.sources.tables import Tables


def _validated(t: Tables) -> DataFrame:
    """Validated assignment requests, materialised once for the append and the outcomes."""
    return cut_lineage(cr.validate_assignments(cr.decode_assignment_requests(t.assignment_requests), t.classrooms))


def decode_assignment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cr.decode_assignment_requests(Tables(spark, tables_dir).assignment_requests)


def validate_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cr.validate_assignments(cr.decode_assignment_requests(t.assignment_requests), t.classrooms)


def append_assignments(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cr.append_assignments(t.classrooms, _validated(t), span)


def assign_videos(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cr.assignment_outcomes(t.classrooms, _validated(t), span)


def assign_classroom_talks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cr.classroom_talk_outcomes(t.classroom_talk_requests, t.classrooms)


def add_assigned_talks(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    t = Tables(spark, tables_dir)
    outcomes = cr.classroom_talk_outcomes(t.classroom_talk_requests, t.classrooms)
    return cr.add_assigned_talks(t.classrooms, outcomes, span)


def count_assigned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cr.count_assigned(Tables(spark, tables_dir).classrooms)


def latest_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cr.latest_assignments(Tables(spark, tables_dir).classrooms)


def classroom_video_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cr.classroom_video_ids(Tables(spark, tables_dir).classrooms)


def lookup_classrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cr.lookup_classrooms(t.classroom_talk_requests, t.classrooms)


def unknown_assigned_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cr.unknown_assigned_videos(t.classrooms, t.talks)


def classroom_subject_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cr.classroom_subject_mix(Tables(spark, tables_dir).classrooms)


def professor_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cr.professor_activity(Tables(spark, tables_dir).classrooms)


def classroom_watch_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many students of each class have voted each talk the class was given."""
    t = Tables(spark, tables_dir)
    return cr.watch_progress(t.classrooms, accepted_votes(t.votes), t.student_accounts)


def student_assignment_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    attrs = cat.talk_attributes(t.talks, t.images, t.tags, t.taxonomy).select(
        F.col("id").alias("video_id"), "title", F.col("main_image_url").alias("image"), "subjects")
    return cr.latest_assignments(t.classrooms).join(attrs, "video_id", "left").select(
        "classroom_id", "video_id", "first_pos", "prof_email", "subject", "date", "title", "image", "subjects")
