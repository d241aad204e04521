"""The schedule's fairness, and blocks placed by it."""

from __future__ import annotations

from collections import Counter

from lectio.llm.mixing import in_mixed_order, mix_sources, period_schedule, whole_parts


def test_every_source_stays_within_a_block_of_its_share(spark):
    weights = {"a": 50.0, "b": 21.5, "c": 7.0, "d": 1.0, "e": 0.001, "f": 33.3, "g": 33.3}
    parts = whole_parts(weights, 400)
    assert sum(parts.values()) == 400 and min(parts.values()) == 1
    rows = sorted(period_schedule(spark, parts).collect(), key=lambda r: r.slot)
    assert [r.slot for r in rows] == list(range(400))
    seen: Counter = Counter()
    for r in rows:
        assert r.nth == seen[r.source]
        seen[r.source] += 1
        assert all(abs(seen[s] - parts[s] * (r.slot + 1) / 400) < 1 for s in parts)


def test_many_sources_are_scheduled_whole(spark):
    parts = whole_parts({f"s{i}": float(i % 50) for i in range(5000)}, 50_000)
    rows = period_schedule(spark, parts).collect()
    assert Counter(r.source for r in rows) == parts
    assert all(r.nth * 50_000 // parts[r.source] <= r.slot < -(-(r.nth + 1) * 50_000 // parts[r.source]) for r in rows)


def test_a_weight_of_zero_gives_the_least_share(spark):
    docs = spark.createDataFrame([(i, "x" * 1000, "ab"[i % 2]) for i in range(100)], "doc_id long, text string, source string")
    slots = {s: [r.slot for r in mix_sources(docs, {"a": 0, "b": 1}, block_chars=1000, period=100).collect() if r.source == s] for s in "ab"}
    assert len(slots["a"]) == len(slots["b"]) == 50
    assert max(slots["b"]) < 100 < max(slots["a"])
    assert mix_sources(docs, {"a": 0, "b": 0}).count() == 100


def test_documents_fill_blocks_in_order(spark):
    rows = [(i, "x" * (i % 7), "big" if i % 3 else f"s{i % 5}", None) for i in range(3000)] + [(3000, None, None, "y"), (3001, "", "s1", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    placed = mix_sources(docs, {"big": 1.0, "s1": 3.0}, block_chars=50, period=60).collect()
    assert sorted(r.doc_id for r in placed) == list(range(3002))
    for source in {r.source for r in placed}:
        own = sorted((r for r in placed if r.source == source), key=lambda r: (r.slot, r.place, r.n_chars))
        at = 0
        for r in own:
            assert r.block * 50 + r.place == at
            at += r.n_chars
    slots: dict = {}
    for r in placed:
        assert slots.setdefault(r.slot, (r.source, r.block)) == (r.source, r.block)
    mixed = in_mixed_order(docs)
    assert mixed.columns == docs.columns and sorted(map(repr, mixed.collect())) == sorted(map(repr, docs.collect()))
    assert in_mixed_order(docs.limit(0)).collect() == []


def test_documents_without_an_id_are_placed(spark):
    rows = [(i if i % 3 else None, f"text {i % 40}", f"s{i % 2}") for i in range(200)] + [(None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(repr, map(tuple, in_mixed_order(docs).collect()))) == sorted(map(repr, rows))


def test_small_sources_interleave(spark):
    docs = spark.createDataFrame([(i, "x" * 2000, f"s{i % 4}") for i in range(200)], "doc_id long, text string, source string")
    order = [r.source for r in sorted(mix_sources(docs).collect(), key=lambda r: (r.slot, r.place))]
    assert sum(a != b for a, b in zip(order, order[1:], strict=False)) >= 20
