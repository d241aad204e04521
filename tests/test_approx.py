"""Approximate vote statistics stay within their stated error against exact counts."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lectio.operators import votes as vt
from lectio.sources.tables import Tables


def test_distinct_voters_within_five_percent(spark, data_root):
    votes = Tables(spark, f"{data_root}/sf0.01").votes
    approx = {r.talk_id: (r.votes, r.approx_students) for r in vt.approx_distinct_voters(votes).collect()}
    exact = {r.talk_id: (r.votes, r.students) for r in vt.accepted_votes(votes).groupBy("talk_id").agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("student_id").alias("students")).collect()}
    assert set(approx) == set(exact)
    for k, (n, est) in approx.items():
        assert n == exact[k][0]
        assert abs(est - exact[k][1]) <= 0.05 * exact[k][1], (k, est, exact[k])


def test_talks_with_few_voters_take_little_memory(spark):
    """A sketch of full size for each of 60,000 talks would take hundreds of megabytes."""
    votes = spark.range(60_000).selectExpr("id AS seq", "current_timestamp() AS ts", "string(id) AS talk_id",
                                           "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN 's' END AS student_id", "5D AS rating")
    found = vt.approx_distinct_voters(votes)
    rows = found.groupBy(F.col("talk_id").cast("long") % 3).agg(F.min("approx_students"), F.max("approx_students")).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1), (1, 1, 1), (2, 0, 0)]
    assert "approx_count_distinct" not in found._jdf.queryExecution().executedPlan().toString()


def test_quantiles_are_near_the_exact_rank(spark, data_root):
    votes = Tables(spark, f"{data_root}/sf0.01").votes
    q = {r.talk_id: (r.p50, r.p90) for r in vt.approx_rating_quantiles(votes).collect()}
    ratings = {}
    for r in vt.accepted_votes(votes).select("talk_id", "rating").collect():
        ratings.setdefault(r.talk_id, []).append(r.rating)
    for k, values in ratings.items():
        values.sort()
        n = len(values)
        slack = max(1, math.ceil(0.01 * n))
        for quantile, got in zip((0.5, 0.9), q[k]):
            target = math.ceil(quantile * n)
            window = values[max(0, target - 1 - slack): target + slack]
            assert got in window, (k, quantile, got)


def test_top_voted_talks_thresholds(spark, data_root):
    votes = Tables(spark, f"{data_root}/sf0.01").votes
    got = {r.talk_id: r.approx_votes for r in vt.top_voted_talks(votes).collect()}
    counts = {r.talk_id: r["count"] for r in vt.accepted_votes(votes).groupBy("talk_id").count().collect()}
    total = sum(counts.values())
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in got and abs(got[k] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert k not in got
