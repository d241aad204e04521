"""Streaming queries: the rating fold, the vote-log summary, daily vote counts
and classroom assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectio.functions import labels as L
from lectio.operators import classrooms as cr
from lectio.operators import ratings as rt
from lectio.operators import votes as vt
from lectio.streaming.sinks import batch_folder_writer

# --- the rating fold --------------------------------------------------------------

FOLD_OUT = T.StructType([T.StructField("seq", T.LongType()), T.StructField("talk_id", T.StringType()),
                         T.StructField("rating", T.DoubleType()), T.StructField("start_avg", T.DoubleType()),
                         T.StructField("start_votes", T.LongType())])


def fold_ratings_stream(requests: DataFrame, talks: DataFrame, start_state: DataFrame) -> DataFrame:
    """Accepted rating requests with the state their talk starts from, for ``log_writer``.

    The rounded mean depends on the order of ``seq``, and a request may arrive
    after later ones.  So the stream keeps a log of requests, and ``fold_view``
    folds it in ``seq`` order.
    """
    decoded = rt.decode_rating_requests_stream(requests)
    validated = rt.validate_rating_requests(decoded, talks).filter(F.col("status") == L.OK)
    start = start_state.select(F.col("id").alias("talk_id"), F.coalesce("avg_rating", F.lit(0.0)).alias("start_avg"),
                               F.coalesce("num_votes", F.lit(0)).cast("bigint").alias("start_votes"))
    return validated.join(start, "talk_id", "left").select(*FOLD_OUT.fieldNames())


# --- per-key sums and counts of accepted votes ---------------------------------

def count_sink_schema(key_names):
    """Schema of the per-key sums and counts the vote streams write."""
    out_fields = [T.StructField(k, T.DateType() if k == "day" else T.StringType()) for k in key_names]
    return T.StructType(out_fields + [T.StructField("total", T.DecimalType(28, 16)), T.StructField("n", T.LongType()),
                                      T.StructField("last_seq", T.LongType())])


def accepted_arrivals(votes: DataFrame) -> DataFrame:
    """Accepted votes of a stream with their UTC day, for ``count_writer``; late votes keep their own day."""
    accepted = votes.filter(vt.rating_check(F.col("talk_id"), F.col("rating")) == L.OK)
    return accepted.select("seq", vt.utc_day(F.col("ts")).alias("day"), "talk_id", vt.exact_rating(F.col("rating")).alias("rating"))


def _current_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("total").cast("decimal(28,16)").alias("total"), F.sum("n").alias("n"))


def summary_view(counts: DataFrame) -> DataFrame:
    """Current per-talk summary from the counts of all micro-batches."""
    cur = _current_counts(counts, ["talk_id"])
    return cur.select("talk_id", vt.mean_rating(F.col("total"), F.col("n")).alias("avg_rating"),
                      F.col("n").alias("total_votes"))


def daily_counts_view(counts: DataFrame) -> DataFrame:
    cur = _current_counts(counts, ["day", "talk_id"])
    return cur.select("day", "talk_id", F.col("n").alias("votes"))


def fold_view(log: DataFrame) -> DataFrame:
    """Each talk's rounded mean and vote count from the log of ``fold_ratings_stream``."""
    start = log.groupBy(F.col("talk_id").alias("id")).agg(
        F.first("start_avg", True).alias("avg_rating"), F.first("start_votes", True).alias("num_votes"))
    return rt.fold_states(log.select("seq", "talk_id", "rating"), start).select("id", "avg_rating", "num_votes")


# --- classroom assignments ---------------------------------------------------------

ENTRY_OUT = T.StructType([T.StructField("classroom_id", T.StringType()), T.StructField("seq", T.LongType()),
                          T.StructField("prof_email", T.StringType()), T.StructField("subject", T.StringType()),
                          T.StructField("video_id", T.StringType()), T.StructField("date", T.StringType())])
PAIR_OUT = T.StructType([T.StructField("classroom_id", T.StringType()), T.StructField("talk_id", T.StringType()),
                         T.StructField("first_seq", T.LongType())])


def assignment_entries_stream(requests: DataFrame, classrooms: DataFrame) -> DataFrame:
    """Accepted assignment entries, decoded and validated in the stream, for ``log_writer``."""
    decoded = cr.decode_assignment_requests_stream(requests)
    ok = cr.validate_assignments(decoded, classrooms).filter(F.col("status") == L.OK)
    return ok.select(*ENTRY_OUT.fieldNames())


def assigned_pairs_stream(requests: DataFrame, classrooms: DataFrame) -> DataFrame:
    """The set of assigned (class, talk) pairs with each pair's first accepted seq.

    A streaming ``min(seq)`` per pair: the state is the pair set, the first seq
    is exact whatever the order inside a micro-batch, and a redelivered request
    changes nothing.
    """
    known = classrooms.select("classroom_id")
    ok = (requests.join(known, "classroom_id", "inner")
          .filter(F.col("talk_id").isNotNull() & (F.col("talk_id") != "")))
    return ok.groupBy("classroom_id", "talk_id").agg(F.min("seq").alias("first_seq"))


def classrooms_view(classrooms: DataFrame, entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Classes with the logged entries appended and new talks added, as the batch jobs compute."""
    entry = F.struct("prof_email", "subject", "video_id", "date")
    logged = entries.dropDuplicates(["seq"]).groupBy("classroom_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", entry.alias("e")))).alias("_log"))
    existing = classrooms.select("classroom_id", F.coalesce("assigned_talks", cr.empty_ids()).alias("_existing"))
    firsts = pairs.groupBy("classroom_id", "talk_id").agg(F.min("first_seq").alias("first_seq"))
    new_pairs = (firsts.join(existing, "classroom_id")
                 .filter(~F.array_contains(F.col("_existing"), F.col("talk_id")))
                 .groupBy("classroom_id").agg(
                     F.array_sort(F.collect_list(F.struct("first_seq", "talk_id"))).alias("_added")))
    j = classrooms.join(logged, "classroom_id", "left").join(new_pairs, "classroom_id", "left")
    assignments = F.when(F.col("_log").isNull(), F.col("assignments")).otherwise(
        F.concat(F.coalesce("assignments", cr.empty_entries()), F.transform("_log", lambda x: x["e"])))
    talks = F.concat(F.coalesce("assigned_talks", cr.empty_ids()),
                     F.coalesce(F.transform("_added", lambda x: x["talk_id"]), cr.empty_ids()))
    return j.select("classroom_id", assignments.alias("assignments"), talks.alias("assigned_talks"))


def start_to_folder(stream: DataFrame, sink_path: str, checkpoint: str, output_mode: str = "update",
                    available_now: bool = True, query_name: str | None = None, write=None):
    """Start ``stream`` into an idempotent batch-folder sink with a checkpoint.

    ``write`` is the ``foreachBatch`` function; by default each micro-batch is written as it is.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write or batch_folder_writer(sink_path)))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
