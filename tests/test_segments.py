"""Segmented ordered computations equal their direct forms, whatever the segment width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lectio.operators import ratings as rt
from lectio.operators.segments import ordered_collect, running_max_before, running_totals


def _hot_log(n=600, seed=3):
    """A made-up log where one key holds most rows; seq is unique but sparse."""
    rnd = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += rnd.randint(1, 5)
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"
        rows.append((seq, key, float(rnd.randint(2, 20)) / 2, rnd.randint(0, 10_000)))
    return rows


@pytest.mark.parametrize("span", [1, 16, 97, 1 << 20])
def test_running_totals(spark, span):
    rows = _hot_log()
    df = spark.createDataFrame(rows, "seq bigint, k string, x double, t bigint")
    got = {r.seq: (r._n, r.s) for r in running_totals(df, ["k"], "seq", {"s": F.col("x")}, span).collect()}
    expect, acc = {}, {}
    for seq, k, x, _ in sorted(rows):
        n, s = acc.get(k, (0, 0.0))
        acc[k] = (n + 1, s + x)
        expect[seq] = acc[k]
    assert got == expect


@pytest.mark.parametrize("span", [1, 13, 1 << 20])
def test_running_max_before(spark, span):
    rows = _hot_log()
    df = spark.createDataFrame(rows, "seq bigint, k string, x double, t bigint")
    got = {r.seq: r._max_before for r in running_max_before(df, "seq", "t", span).collect()}
    best, expect = None, {}
    for seq, _, _, t in sorted(rows):
        expect[seq] = best
        best = t if best is None else max(best, t)
    assert got == expect


@pytest.mark.parametrize("span", [3, 1 << 20])
def test_ordered_collect(spark, span):
    rows = _hot_log()
    df = spark.createDataFrame(rows, "seq bigint, k string, x double, t bigint")
    got = {r.k: r.values for r in ordered_collect(df, ["k"], "seq", F.col("t"), span).collect()}
    expect = {}
    for seq, k, _, t in sorted(rows):
        expect.setdefault(k, []).append(t)
    assert got == expect


@pytest.mark.parametrize("span", [1, 5, 64, 1 << 20])
def test_fold_matches_sequential_loop(spark, span):
    rows = _hot_log(800, seed=11)
    votes = spark.createDataFrame([(s, k, x) for s, k, x, _ in rows], "seq bigint, talk_id string, rating double")
    # k3 starts off the rating scale (corrupt state), which the fold must still replay exactly.
    state = spark.createDataFrame([("hot", 3.3, 7), ("k1", 9.9, 0), ("k2", 0.0, 0), ("k3", 42.0, 3)],
                                  "id string, avg_rating double, num_votes bigint")
    start = {"hot": (3.3, 7), "k1": (9.9, 0), "k2": (0.0, 0), "k3": (42.0, 3)}
    cur, receipts = {}, {}
    for seq, k, x, _ in sorted(rows):
        avg, n = cur.get(k, start.get(k, (0.0, 0)))
        new = round((avg * n + x) / (n + 1), 1)
        receipts[seq] = (k, avg, new, n + 1)
        cur[k] = (new, n + 1)
    finals = {r.id: (r.avg_rating, r.num_votes) for r in rt.fold_states(votes, state).collect()}
    assert finals == cur
    got = {r.seq: (r.talk_id, r.old_avg, r.new_avg, r.total_votes)
           for r in rt.rating_receipts(votes, state, span).collect()}
    assert got == receipts


def test_fold_of_two_batches_equals_one(spark):
    rows = _hot_log(300, seed=5)
    votes = spark.createDataFrame([(s, k, x) for s, k, x, _ in rows], "seq bigint, talk_id string, rating double")
    empty = spark.createDataFrame([], "id string, avg_rating double, num_votes bigint")
    cut = sorted(r[0] for r in rows)[150]
    first = rt.fold_states(votes.filter(F.col("seq") < cut), empty)
    middle = first.select("id", "avg_rating", "num_votes")
    second = {r.id: (r.avg_rating, r.num_votes) for r in rt.fold_states(votes.filter(F.col("seq") >= cut), middle).collect()}
    whole = {r.id: (r.avg_rating, r.num_votes) for r in rt.fold_states(votes, empty).collect()}
    for k, v in whole.items():
        if k in second:
            assert second[k] == v


def test_late_votes_of_a_talk_are_not_replayed(spark):
    """However many votes a talk has, few of them form its group, and the fold needs no Python."""
    rnd = random.Random(2)
    rows = [(i, "hot" if i % 3 else f"k{i % 7}", rnd.choice([1.0, 10.0, 5.5])) for i in range(3000)]
    votes = spark.createDataFrame(rows, "seq bigint, talk_id string, rating double")
    starts = {"hot": (7.25, 0), "k1": (0.0, 500), "k2": (7.25, 500), "k3": (-3.0, 1), "k4": (10.0, 199)}
    state = spark.createDataFrame([(k, *v) for k, v in starts.items()], "id string, avg_rating double, num_votes bigint")
    folded = rt._folded(votes, state)
    assert folded.where("talk_id = 'hot'").first().replayed == rt.SETTLED
    found = rt.rating_receipts(votes, state)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    current, expect = dict(starts), {}
    for seq, talk, x in rows:
        avg, n = current.get(talk, (0.0, 0))
        current[talk] = (round((avg * n + x) / (n + 1), 1), n + 1)
        expect[seq] = (avg, *current[talk])
    assert {r.seq: (r.old_avg, r.new_avg, r.total_votes) for r in found.collect()} == expect
