"""Rating-endpoint queries: decoding, validating and folding rating requests,
and the rated catalog after the fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.functions import labels as L
from lectio.operators import catalog as cat
from lectio.operators import ratings as rt
from lectio.operators import votes as vt
from lectio.operators.common import cut_lineage
from lectio.operators.segments import DEFAULT_SPAN
from lectio.sources.tables import Tables


def _validated(t: Tables) -> DataFrame:
    """Validated requests, materialised once: every later step (segments, the
    fold, receipts, outcomes) reads these typed rows instead of re-parsing bodies."""
    checked = rt.validate_rating_requests(rt.decode_rating_requests(t.rating_requests), t.talks)
    return cut_lineage(checked)


def _ok_requests(t: Tables) -> DataFrame:
    return _validated(t).filter(F.col("status") == L.OK).select("seq", "talk_id", "rating")


def final_fold_states(t: Tables, seed: int = 0) -> DataFrame:
    return rt.fold_states(_ok_requests(t), cat.seed_ratings(t.talks, seed))


def decode_rating_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.decode_rating_requests(Tables(spark, tables_dir).rating_requests)


def validate_rating_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rt.validate_rating_requests(rt.decode_rating_requests(t.rating_requests), t.talks)


def fold_ratings(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return final_fold_states(Tables(spark, tables_dir), seed)


def rating_receipts(spark: SparkSession, tables_dir: str, seed: int = 0,
                    span: int = DEFAULT_SPAN) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rt.rating_receipts(_ok_requests(t), cat.seed_ratings(t.talks, seed), span)


def update_ratings(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    rated = cat.build_rated_catalog(t.talks, t.details, t.images, t.tags, t.related, t.taxonomy, seed)
    return rt.update_ratings(rated, final_fold_states(t, seed))


def submit_ratings(spark: SparkSession, tables_dir: str, seed: int = 0, span: int = DEFAULT_SPAN) -> DataFrame:
    """One outcome per distinct request seq, with the receipt of accepted votes."""
    t = Tables(spark, tables_dir)
    validated = _validated(t)
    ok = validated.filter(F.col("status") == L.OK).select("seq", "talk_id", "rating")
    return rt.request_outcomes(validated, rt.rating_receipts(ok, cat.seed_ratings(t.talks, seed), span))


def talk_stats(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    seeded = cat.seed_ratings(t.talks, seed)
    folded = final_fold_states(t, seed).select(F.col("id").alias("_fid"), F.col("avg_rating").alias("_fa"),
                                                     F.col("num_votes").alias("_fn"))
    cur = seeded.join(folded, seeded["id"] == folded["_fid"], "left")
    return cur.select("id",
                      F.coalesce(F.when(F.col("_fid").isNotNull(), F.col("_fn")).otherwise(F.col("num_votes")),
                                 F.lit(0)).cast("bigint").alias("num_votes"),
                      F.coalesce(F.when(F.col("_fid").isNotNull(), F.col("_fa")).otherwise(F.col("avg_rating")),
                                 F.lit(0.0)).alias("avg_rating"))


def rating_system_gap(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    log = vt.rating_summary(t.votes).select(F.col("talk_id"), F.col("avg_rating").alias("log_avg"),
                                            F.col("total_votes").alias("log_votes"))
    fold = final_fold_states(t, seed).select(F.col("id").alias("talk_id"), F.col("avg_rating").alias("fold_avg"),
                                                   F.col("num_votes").alias("fold_votes"))
    return log.join(fold, "talk_id", "inner").select(
        "talk_id", "log_avg", "log_votes", "fold_avg", "fold_votes",
        (F.col("fold_avg") - F.col("log_avg")).alias("gap"))
