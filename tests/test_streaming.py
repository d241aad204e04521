"""Streaming jobs reach the batch results, across restarts and redeliveries."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from lectio import schemas
from lectio.plans import classrooms as class_plans
from lectio.plans import ratings as rating_plans
from lectio.plans import votes as vote_plans
from lectio.sources.tables import read_table
from lectio.streaming import runner


def _stage_and_run(spark, tables, scratch, job, names, parts=3, redeliver=True):
    """Deliver each table in parts by seq, the latest first, restarting the job after each;
    the last part also repeats some earlier rows, as a redelivering client would."""
    sources = [f"{scratch}/in-{n}" for n in names]
    frames = [read_table(spark, tables, n) for n in names]
    bounds = [f.select(F.min("seq"), F.max("seq")).first() for f in frames]
    for i in range(parts):
        for src, f, (lo, hi) in zip(sources, frames, bounds):
            width = (hi - lo) // parts + 1
            part = f.filter((F.col("seq") > hi - (i + 1) * width) & (F.col("seq") <= hi - i * width))
            if redeliver and i == parts - 1:
                part = part.unionByName(f.filter(F.col("seq") > hi - width).limit(20))
            part.coalesce(1).write.mode("append").parquet(src)
        runner.run_stream_job(spark, job, sources, tables, f"{scratch}/out", f"{scratch}/ck")
    return f"{scratch}/out"


def test_stream_fold_equals_batch(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    out = _stage_and_run(spark, tables, scratch, "stream-fold-ratings", ["rating_requests"])
    got = sorted(map(tuple, runner.fold_result(spark, out).collect()))
    batch = sorted(map(tuple, rating_plans.fold_ratings(spark, tables).select("id", "avg_rating", "num_votes").collect()))
    assert got == batch


def test_stream_summary_and_daily_counts_equal_batch(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    out = _stage_and_run(spark, tables, f"{scratch}/s", "stream-rating-summary", ["votes"])
    assert sorted(map(tuple, runner.summary_result(spark, out).collect())) == \
        sorted(map(tuple, vote_plans.rating_summary(spark, tables).collect()))
    out = _stage_and_run(spark, tables, f"{scratch}/d", "stream-daily-vote-counts", ["votes"])
    batch = vote_plans.daily_vote_summary(spark, tables).select("day", "talk_id", "votes")
    assert sorted(map(tuple, runner.daily_counts_result(spark, out).collect())) == sorted(map(tuple, batch.collect()))


def test_stream_assignments_equal_batch(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    out = _stage_and_run(spark, tables, scratch, "stream-assignments", ["assignment_requests", "classroom_talk_requests"])
    classrooms = read_table(spark, tables, "classrooms")
    got = {r.classroom_id: (r.assignments, r.assigned_talks)
           for r in runner.assignments_result(spark, out, classrooms).collect()}
    appended = {r.classroom_id: r.assignments for r in class_plans.append_assignments(spark, tables).collect()}
    added = {r.classroom_id: r.assigned_talks for r in class_plans.add_assigned_talks(spark, tables).collect()}
    assert got == {k: (appended[k], added[k]) for k in appended}


def test_counted_votes_are_kept_in_files(spark, scratch):
    """A copy that arrives after a restart is left out by the files of the checkpoint, not by state that executors hold."""
    def deliver(*votes):
        rows = [(seq, datetime(2026, 1, day, tzinfo=timezone.utc), talk, "s", 5.0) for seq, day, talk in votes]
        spark.createDataFrame(rows, schemas.VOTES).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        runner.run_stream_job(spark, "stream-daily-vote-counts", [f"{scratch}/in"], scratch, f"{scratch}/out", f"{scratch}/ck")

    deliver((5_000_000, 2, "a"), (5_000_001, 2, "a"), (5_000_001, 2, "a"), (7, 1, "b"))
    deliver((5_000_000, 2, "a"), (8, 2, "a"), (9_000_000, 3, "b"))
    deliver((7, 1, "b"), (6, 1, "b"))
    found = {(r.day.day, r.talk_id): r.votes for r in runner.daily_counts_result(spark, f"{scratch}/out").collect()}
    assert found == {(2, "a"): 3, (1, "b"): 2, (3, "b"): 1}
    assert spark.read.parquet(f"{scratch}/ck/counted").agg(F.sum("n")).first()[0] == 6
    assert not os.path.exists(f"{scratch}/ck/state")
