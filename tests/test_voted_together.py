"""Talks whose voters overlap."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from random import Random

import pytest

from lectio import schemas
from lectio.operators import votes as vt


def _tables(spark):
    """Made-up votes: talk 0 draws nearly all students, some votes are for unknown talks or lack a student."""
    draw, day = Random(5), datetime(2025, 9, 1)
    rows = [(i, day, str(min(draw.randrange(40), draw.randrange(40))), draw.choice(["", None, *map(str, range(60))]), draw.choice([0.0, 5.0, 9.0]))
            for i in range(1500)]
    rows += [(2000 + i, day, "0", str(i), 5.0) for i in range(58)]
    votes = spark.createDataFrame(rows + rows[:50], schemas.TABLE_SCHEMAS["votes"])
    return rows, votes, spark.range(35).selectExpr("cast(id as string) as id")


@pytest.mark.parametrize("many, batch", [(100_000, 10_000), (30, 7)])
def test_overlaps_are_exact(spark, monkeypatch, many, batch):
    """Whether or not some talks have many voters, and whatever rows reach Python at once."""
    monkeypatch.setattr(vt, "MANY_VOTERS", many, raising=False)
    rows, votes, talks = _tables(spark)
    voters = defaultdict(set)
    for _, _, talk, student, rating in rows:
        if student and rating >= 1 and int(talk) < 35:
            voters[talk].add(student)
    assert many > 60 or 1 < sum(len(v) > many for v in voters.values()) < len(voters)
    expected = set()
    for a in voters:
        met = [(-len(voters[a] & voters[b]) / len(voters[a] | voters[b]), b, len(voters[a] & voters[b])) for b in voters if a != b and voters[a] & voters[b]]
        expected |= {(a, i + 1, b, shared, -s) for i, (s, b, shared) in enumerate(sorted(met)[:6])}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        assert {tuple(r) for r in vt.talks_voted_together(votes, talks).collect()} == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_pairs_do_not_meet_in_a_join_of_votes(spark):
    _, votes, talks = _tables(spark)
    plan = vt.talks_voted_together(votes, talks)._jdf.queryExecution().executedPlan().toString()
    assert "student_id" not in plan


def test_no_votes_give_no_rows(spark):
    _, votes, talks = _tables(spark)
    assert vt.talks_voted_together(votes.limit(0), talks).isEmpty()
