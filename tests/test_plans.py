"""Physical plans: no cartesian products, no Python,
top-k planned as a group limit, and scans that prune columns."""

from __future__ import annotations

import pytest

from lectio.registry import QUERIES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"related_clusters"}))
def test_no_cartesian_and_no_python(spark, data_root, name):
    plan = _plan(QUERIES[name](spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(p in plan for p in ("MapInPandas", "FlatMapGroupsInPandas", "BatchEvalPython", "ArrowEvalPython")), name


def test_top_k_is_a_group_limit(spark, data_root):
    df = QUERIES["watch_next"](spark, f"{data_root}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(QUERIES["rating_summary"](spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,talk_id:string,student_id:string,rating:double>" in plan
    plan = _plan(QUERIES["related_in_degree"](spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:string,slug:string>" in plan
