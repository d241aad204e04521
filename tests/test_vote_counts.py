"""Counts of votes by day and outcome."""

from __future__ import annotations

import re

from lectio import schemas
from lectio.operators import common
from lectio.operators import votes as vt


def test_status_counts_hold_few_votes_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 100, raising=False)
    votes = spark.range(1_000).selectExpr("id % 900 AS seq", "timestamp'2026-01-01 12:00:00Z' AS ts", "CASE WHEN id % 900 < 800 THEN 'a' ELSE 'b' END AS talk_id",
                                          "'s' AS student_id", "IF(id % 900 < 10, 11D, 5D) AS rating")
    talks = spark.createDataFrame([("a", "a", None, None, None)], schemas.TABLE_SCHEMAS["talks"])
    counts = vt.vote_status_counts(votes, talks)
    assert {r.status: (r.votes, r.redelivered) for r in counts.collect()} == {"ok": (790, 90), "out_of_range": (10, 10), "not_found": (100, 0)}
    # Votes are dealt by seq before anything is held by seq.
    assert re.search(r"hashpartitioning\(seq#\d+L, 11\), REPARTITION_BY_NUM", counts._jdf.queryExecution().executedPlan().toString())
