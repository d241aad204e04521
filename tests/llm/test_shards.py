"""Balance and stability of the lookup table, and placement of odd keys."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from lectio.llm.shards import fill_table, place

SHARDS = [f"s{i}" for i in range(40)]


def test_slots_are_equal_and_stable():
    table = fill_table(SHARDS)
    assert set(Counter(table).values()) <= {65_537 // 40, 65_537 // 40 + 1}
    fewer = fill_table(SHARDS[:-1])
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 39)
    assert moved < 0.05 * len(table)
    assert [SHARDS[::-1][i] for i in fill_table(SHARDS[::-1], 101)] == [SHARDS[i] for i in fill_table(SHARDS, 101)]


def test_every_row_gets_one_shard(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), ("k", "c"), ("k", "d"), ("", None)], "key string, slot string")
    got = place(rows, F.col("key"), SHARDS).collect()
    assert len(got) == 5 and len({r.shard for r in got if r.key is None}) == len({r.shard for r in got if r.key == "k"}) == 1
    assert place(rows.limit(0), F.col("key"), SHARDS).collect() == []
    with pytest.raises(ValueError):
        place(rows, F.col("key"), [])
