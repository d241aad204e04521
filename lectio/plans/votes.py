"""Vote-log queries: validation, summaries and reports over the student vote log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectio.operators import catalog as cat
from lectio.operators import votes as vt
from lectio.operators.segments import DEFAULT_SPAN
from lectio.operators.common import talk_ids
from lectio.sources.tables import Tables


def validate_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return vt.validate_votes(t.votes, t.talks).drop("ts")


def rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vt.rating_summary(Tables(spark, tables_dir).votes)


def running_rating_summary(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    return vt.running_rating_summary(Tables(spark, tables_dir).votes, span)


def record_votes(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    return vt.record_votes(Tables(spark, tables_dir).votes, span)


def talk_vote_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    summary = vt.rating_summary(t.votes)
    return (talk_ids(t.talks, "talk_id").join(summary, "talk_id", "left")
            .select("talk_id", F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("avg_rating"),
                    F.coalesce(F.col("total_votes"), F.lit(0)).cast("bigint").alias("total_votes")))


def daily_vote_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vt.daily_vote_summary(Tables(spark, tables_dir).votes)


def repeat_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vt.repeat_voters(Tables(spark, tables_dir).votes)


def talks_voted_together(spark: SparkSession, tables_dir: str, k: int = 6) -> DataFrame:
    t = Tables(spark, tables_dir)
    return vt.talks_voted_together(t.votes, t.talks, k)


def student_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vt.student_activity(Tables(spark, tables_dir).votes)


def top_rated_by_subject(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best talks of every subject by the vote-log mean; the window's
    group limit keeps k rows per subject before the shuffle, so a subject
    holding most talks does not funnel them all into one task."""
    t = Tables(spark, tables_dir)
    attrs = cat.talk_attributes(t.talks, t.images, t.tags, t.taxonomy).select("id", "title", "subjects")
    summary = vt.rating_summary(t.votes).withColumnRenamed("talk_id", "id")
    rows = attrs.join(summary, "id", "inner").select(F.explode("subjects").alias("subject"), "id", "title",
                                                     "avg_rating", "total_votes")
    w = Window.partitionBy("subject").orderBy(F.col("avg_rating").desc(), F.col("total_votes").desc(),
                                              F.col("id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("subject", F.col("rank").cast("int"), F.col("id").alias("talk_id"), "title",
                         "avg_rating", "total_votes")


def vote_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return vt.vote_status_counts(t.votes, t.talks)


def late_votes(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    return vt.late_votes(Tables(spark, tables_dir).votes, span)


def approx_distinct_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vt.approx_distinct_voters(Tables(spark, tables_dir).votes)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vt.approx_rating_quantiles(Tables(spark, tables_dir).votes)


def approx_top_voted_talks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vt.top_voted_talks(Tables(spark, tables_dir).votes)


def subject_vote_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the vote log rates each subject's talks: talks with accepted votes,
    accepted votes, and their mean (plain and rounded half up on the binary value).

    Votes are summed per talk first, so the join to subjects and the explode
    of subject lists see one row per talk, never one per vote.
    """
    from lectio.functions.rounding import round_binary_half_up
    t = Tables(spark, tables_dir)
    per_talk = vt.accepted_votes(t.votes).groupBy("talk_id").agg(
        F.sum(vt.exact_rating(F.col("rating"))).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    attrs = cat.talk_attributes(t.talks, t.images, t.tags, t.taxonomy).select(
        F.col("id").alias("talk_id"), "subjects")
    rows = per_talk.join(attrs, "talk_id").select(F.explode("subjects").alias("subject"), "talk_id", "_sum", "_n")
    agg = rows.groupBy("subject").agg(F.count(F.lit(1)).alias("talks"), F.sum("_n").alias("votes"),
                                      F.sum("_sum").alias("_total"))
    mean = F.col("_total").cast("double") / F.col("votes")
    return agg.select("subject", "talks", "votes", mean.alias("avg_rating"),
                      round_binary_half_up(mean).alias("rounded_avg"))


def subject_rating_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month and school subject: talks voted, accepted votes and their
    plain mean, to follow how a subject's talks are received over the school year.

    Votes are first summed per (talk, month), so subjects are joined to one row
    per talk and month rather than to every vote.
    """
    t = Tables(spark, tables_dir)
    acc = vt.accepted_votes(t.votes)
    per_talk = acc.groupBy("talk_id", F.trunc(vt.utc_day(F.col("ts")), "month").alias("month")).agg(
        F.sum(vt.exact_rating(F.col("rating"))).alias("_sum"), F.count(F.lit(1)).alias("_n"))
    attrs = cat.talk_attributes(t.talks, t.images, t.tags, t.taxonomy).select(
        F.col("id").alias("talk_id"), "subjects")
    rows = per_talk.join(attrs, "talk_id").select("month", F.explode("subjects").alias("subject"), "_sum", "_n")
    return rows.groupBy("month", "subject").agg(
        F.count(F.lit(1)).alias("talks"), F.sum("_n").alias("votes"),
        (F.sum("_sum").cast("double") / F.sum("_n")).alias("avg_rating"))
