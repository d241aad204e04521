"""The stored vote log, extended file by file.

* ``<log>/batch=<n>/seq_range=<r>``: the accepted votes that run ``n`` added.  A range
  holds 2**20 numbers, so a run looks for known votes in the ranges it touches only.
* ``<log>-totals/batch=<n>``: each talk's sum and number of all votes up to run ``n``.
* the quarantine: rejected votes with their status, laid out like the log.

A run answers its votes first, then extends the log, then writes the totals.  If it is
lost in between, the next one finds votes that no totals hold yet, and counts them in.
Runs on one log must follow one another.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.functions import labels as L
from lectio.operators.common import broadcast_if_small, dedupe_by, join_spread, stage_table
from lectio.operators.segments import DEFAULT_SPAN, running_totals, segment_of
from lectio.operators.votes import exact_rating, mean_rating, rating_check

SEQ_RANGE = 1 << 20
VOTES = "seq long, ts timestamp, talk_id string, student_id string, rating double"
TOTALS = "talk_id string, total decimal(38,16), votes long"


def read_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A table of batches with its ``batch`` numbers; empty if nothing was written yet."""
    schema = f"{columns}, batch int"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def last_batch(table: DataFrame) -> int:
    """The greatest batch number among the files of ``table``, 0 without any."""
    return max((int(n) for file in table.inputFiles() for n in re.findall(r"/batch=(\d+)/", file)), default=0)


def _unknown(rows: DataFrame, stored: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Rows whose ``seq`` is not ``stored``; only the ranges that ``rows`` touch are read.

    ``ranges`` lists them with ``status`` where reading them from ``rows`` would cost a shuffle.
    """
    # A comparison on the smaller side lets Spark prune the other's partitions while it runs.
    touched = broadcast_if_small((rows if ranges is None else ranges).where("status <> ''").select("seq_range").distinct())
    held = stored.join(touched, "seq_range", "left_semi")
    return rows.join(held.select("seq"), "seq", "left_anti")


def new_votes(votes: DataFrame, log: str, quarantine: str) -> DataFrame:
    """Votes that neither the log nor the quarantine holds, each seq once, with ``status`` and ``seq_range``.

    Votes are dealt by ``seq`` once, both to drop copies and to meet the stored ones.
    """
    spark = votes.sparkSession
    checked = [rating_check(F.col("talk_id"), F.col("rating")).alias("status"), segment_of(F.col("seq"), SEQ_RANGE).alias("seq_range")]
    rows = dedupe_by(votes.select("seq", "ts", "talk_id", "student_id", "rating"))
    stored = [table for path in (log, quarantine) if last_batch(table := read_batches(spark, path, "seq long, seq_range long"))]
    ranges = stage_table(votes.select(*checked).distinct(), "ranges-arrived") if stored else None
    for table in stored:
        rows = _unknown(rows, table, ranges)
    return stage_table(rows.select("*", *checked), "votes-new")


def talk_totals(spark: SparkSession, log: str) -> DataFrame:
    """``talk_id, total, votes`` over the whole log: the last totals written, and the votes added since."""
    totals = read_batches(spark, f"{log.rstrip('/')}-totals", TOTALS)
    known = last_batch(totals)
    since = read_batches(spark, log, VOTES).where(F.col("batch") > known)
    return _sum_totals(totals.where(F.col("batch") == known), since)


def _sum_totals(totals: DataFrame, votes: DataFrame) -> DataFrame:
    rows = totals.select("talk_id", "total", "votes").union(
        votes.groupBy("talk_id").agg(F.sum(exact_rating(F.col("rating"))).cast("decimal(38,16)"), F.count(F.lit(1))))
    return rows.groupBy("talk_id").agg(F.sum("total").alias("total"), F.sum("votes").alias("votes"))


def answer_votes(new: DataFrame, before: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """One answer for each of the ``new`` votes: accepted ones get their talk's mean and number of votes as
    they stand after it, on top of the totals ``before``; others get nulls."""
    run = running_totals(new.where(F.col("status") == L.OK).select("seq", "talk_id", "status", "rating"), ["talk_id"], "seq",
                         {"_sum": exact_rating(F.col("rating"))}, span)
    run = join_spread(run, before, "talk_id", by="seq", how="left")
    count = F.coalesce("votes", F.lit(0)) + F.col("_n")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("decimal(37,16)") + F.col("_sum")
    accepted = run.select("seq", "talk_id", "status", mean_rating(total, count).alias("avg_rating"), count.cast("bigint").alias("total_votes"))
    return accepted.union(new.where(F.col("status") != L.OK).select(
        "seq", "talk_id", "status", F.lit(None).cast("double"), F.lit(None).cast("bigint")))


def store_votes(new: DataFrame, before: DataFrame, log: str, quarantine: str) -> None:
    """Add the ``new`` votes to the log or the quarantine, and write the new totals."""
    spark = new.sparkSession
    log = log.rstrip("/")
    number = 1 + max(last_batch(read_batches(spark, path, "seq long")) for path in (log, quarantine, f"{log}-totals"))
    accepted = new.where(F.col("status") == L.OK)
    stamped = accepted.drop("status").withColumn("ts", F.coalesce(F.col("ts"), F.current_timestamp()))
    for rows, path in ((new.where(F.col("status") != L.OK), quarantine), (stamped, log)):
        rows.repartition("seq_range").withColumn("batch", F.lit(number)).write.mode("append").partitionBy("batch", "seq_range").parquet(path)
    _sum_totals(before, accepted).withColumn("batch", F.lit(number)).write.mode("append").partitionBy("batch").parquet(f"{log}-totals")


def record_batch(votes: DataFrame, log: str, quarantine: str, answers: str, span: int = DEFAULT_SPAN) -> None:
    """Answer the votes of a new file at ``answers`` and add them to the log.

    ``answers`` must be a new path.  Votes stored before are neither answered nor counted again, so recording a file
    twice changes nothing.  A vote without a client time is stamped with the time of
    the write; repeat voters are kept, as both rating paths allow.
    """
    new = new_votes(votes, log, quarantine)
    before = stage_table(talk_totals(votes.sparkSession, log), "vote-totals")
    answer_votes(new, before, span).repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(answers)
    store_votes(new, before, log, quarantine)
