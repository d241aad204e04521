"""Starting the streaming jobs and reading their current results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectio import schemas
from lectio.operators import catalog as cat
from lectio.sources.tables import Tables
from lectio.streaming import jobs as sj
from lectio.streaming.sinks import count_writer, log_writer, read_sink

# Files per micro-batch; files are read in arrival (modification time) order, and
# rows inside a micro-batch are ordered by seq, so any batch size gives the same state.
FILES_PER_TRIGGER = 100
# What the vote streams count by.
COUNT_KEYS = {"stream-rating-summary": ["talk_id"], "stream-daily-vote-counts": ["day", "talk_id"]}


def file_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def run_stream_job(spark: SparkSession, job: str, sources: list[str], tables_dir: str, output: str,
                   checkpoint: str, seed: int = 0, available_now: bool = True,
                   files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Run one streaming job until its sources are drained (or forever)."""
    from functools import partial
    t = Tables(spark, tables_dir)
    file_stream_ = partial(file_stream, files_per_trigger=files_per_trigger)
    out, ck = output.rstrip("/"), checkpoint.rstrip("/")
    if job == "stream-fold-ratings":
        stream = sj.fold_ratings_stream(file_stream_(spark, sources[0], schemas.RAW_REQUESTS), t.talks,
                                        cat.seed_ratings(t.talks, seed))
        queries = [sj.start_to_folder(stream, out, ck, "append", available_now, write=log_writer(out))]
    elif job in COUNT_KEYS:
        stream = sj.accepted_arrivals(file_stream_(spark, sources[0], schemas.VOTES))
        queries = [sj.start_to_folder(stream, out, ck, "append", available_now,
                                      write=count_writer(out, f"{ck}/counted", COUNT_KEYS[job]))]
    elif job == "stream-assignments":
        entries = sj.assignment_entries_stream(file_stream_(spark, sources[0], schemas.RAW_REQUESTS), t.classrooms)
        pairs = sj.assigned_pairs_stream(file_stream_(spark, sources[1], schemas.CLASSROOM_TALK_REQUESTS),
                                         t.classrooms)
        queries = [sj.start_to_folder(entries, f"{out}/entries", f"{ck}/entries", "append", available_now,
                                      write=log_writer(f"{out}/entries")),
                   sj.start_to_folder(pairs, f"{out}/pairs", f"{ck}/pairs", "update", available_now)]
    else:
        raise ValueError(f"unknown streaming job {job}")
    for q in queries:
        q.awaitTermination()


def fold_result(spark: SparkSession, output: str) -> DataFrame:
    return sj.fold_view(read_sink(spark, output, sj.FOLD_OUT))


def summary_result(spark: SparkSession, output: str) -> DataFrame:
    return sj.summary_view(read_sink(spark, output, sj.count_sink_schema(COUNT_KEYS["stream-rating-summary"])))


def daily_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return sj.daily_counts_view(read_sink(spark, output, sj.count_sink_schema(COUNT_KEYS["stream-daily-vote-counts"])))


def assignments_result(spark: SparkSession, output: str, classrooms: DataFrame) -> DataFrame:
    out = output.rstrip("/")
    entries = read_sink(spark, f"{out}/entries", sj.ENTRY_OUT)
    pairs = read_sink(spark, f"{out}/pairs", sj.PAIR_OUT)
    return sj.classrooms_view(classrooms, entries, pairs)
