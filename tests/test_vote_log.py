"""The stored vote log continues over runs, repeats and lost runs."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from lectio import schemas
from lectio.operators import vote_log as vl
from lectio.operators import votes as vt


def _votes(spark, *rows):
    return spark.createDataFrame([(seq, None, talk, "s", rating) for seq, talk, rating in rows], schemas.VOTES)


def _record(spark, scratch, votes, name):
    vl.record_batch(votes, f"{scratch}/log", f"{scratch}/rejected", f"{scratch}/{name}")
    return [tuple(r) for r in spark.read.parquet(f"{scratch}/{name}").orderBy("seq").collect()]


def test_means_continue_from_the_log(spark, scratch):
    first = _votes(spark, (1, "a", 10.0), (2, "a", 10.0), (3, "b", 0.5), (4, None, 5.0))
    assert _record(spark, scratch, first, "one") == [
        (1, "a", "ok", 10.0, 1), (2, "a", "ok", 10.0, 2), (3, "b", "out_of_range", None, None), (4, None, "missing_field", None, None)]
    assert _record(spark, scratch, first, "again") == []
    # An earlier number may arrive later; copies and votes stored before are left out.
    second = _votes(spark, (0, "a", 1.0), (0, "a", 1.0), (2, "a", 10.0), (3, "b", 0.5), (1 << 30, "b", 7.5))
    assert _record(spark, scratch, second, "two") == [(0, "a", "ok", 7.0, 3), (1 << 30, "b", "ok", 7.5, 1)]
    log = spark.read.parquet(f"{scratch}/log")
    assert sorted(r.seq for r in log.collect()) == [0, 1, 2, 1 << 30] and log.where("ts is null").count() == 0
    assert spark.read.parquet(f"{scratch}/rejected").count() == 2


def test_votes_without_totals_are_counted_in(spark, scratch):
    log = f"{scratch}/log"
    _record(spark, scratch, _votes(spark, (1, "a", 10.0)), "one")
    # A run that was lost after it had extended the log.
    _votes(spark, (2, "a", 9.0)).withColumn("batch", F.lit(2)).withColumn("seq_range", F.lit(0)).write.mode("append").partitionBy(
        "batch", "seq_range").parquet(log)
    assert _record(spark, scratch, _votes(spark, (2, "a", 9.0), (3, "a", 5.0)), "three") == [(3, "a", "ok", 8.0, 3)]
    assert [(r.talk_id, float(r.total), r.votes) for r in vl.talk_totals(spark, log).collect()] == [("a", 24.0, 3)]


def test_known_votes_are_looked_up_in_touched_ranges_only(spark, scratch):
    _record(spark, scratch, _votes(spark, (1, "a", 10.0), (5 << 20, "a", 9.0)), "one")
    arrived = _votes(spark, (2, "a", 9.0)).withColumn("status", F.lit("ok")).withColumn("seq_range", F.lit(0).cast("long"))
    arrived.write.parquet(f"{scratch}/arrived")
    found = vl._unknown(spark.read.parquet(f"{scratch}/arrived"), vl.read_batches(spark, f"{scratch}/log", "seq long, seq_range long"))
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString().lower()


def test_means_do_not_depend_on_order(spark):
    ratings = [7.8, 7.9, 8.9, 8.8]
    rows = [(4 * t + i, str(t), r) for t, order in enumerate(itertools.permutations(ratings)) for i, r in enumerate(order)]
    votes = _votes(spark, *rows)
    assert {r.avg_rating for r in vt.rating_summary(votes).collect()} == {8.3}
    for span in (1, 3, 1 << 20):
        last = vt.running_rating_summary(votes, span).where("total_votes = 4").collect()
        assert len(last) == 24 and {r.avg_rating for r in last} == {8.3}


def test_new_votes_are_written_once(spark, scratch, monkeypatch):
    written, stage = [], vl.stage_table
    monkeypatch.setattr(vl, "stage_table", lambda df, label: written.append("seq" in df.columns) or stage(df, label))
    new = vl.new_votes(_votes(spark, (1, "a", 10.0), (1, "a", 10.0), (2, None, 1.0)), f"{scratch}/log", f"{scratch}/rejected")
    assert sorted((r.seq, r.status) for r in new.collect()) == [(1, "ok"), (2, "missing_field")] and written == [True]
