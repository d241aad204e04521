"""Links and groups against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lectio.llm import vectors
from lectio.llm.vectors import near_vectors


def _plain(rows: dict) -> dict:
    ok = {i: np.array(v, float) for i, v in rows.items()
          if v and len(v) == 12 and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    ids = np.array(list(ok))
    unit = np.stack([v / np.linalg.norm(v) for v in ok.values()])
    near = unit @ unit.T >= 0.9
    label = ids.copy()
    while True:
        new = np.where(near, label[None, :], ids.max()).min(axis=1)
        if (new == label).all():
            break
        label = new
    found = {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(1), label, strict=True)}
    return {i: found.get(i, (0, i)) for i in rows}


@pytest.mark.parametrize("interval", [4096, 37])
def test_links_match_all_pairs(spark, monkeypatch, interval):
    monkeypatch.setattr(vectors, "LEAF", 16)
    monkeypatch.setattr(vectors, "INTERVAL", interval)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 12))
    points = [centres[rng.integers(12)] + rng.normal(size=12) * rng.choice([0.1, 0.3, 1]) for _ in range(260)]
    rows = {i: [float(x) for x in p.astype(np.float32)] for i, p in enumerate(points)}
    rows |= {300: rows[5], 301: rows[5], 302: [2 * x for x in rows[5]], 303: None, 304: [], 305: [0.0] * 12, 306: [1.0] * 11 + [None],
             307: [1.0] * 11 + [float("nan")], 308: [1.0] * 11 + [float("inf")], 309: [1.0] * 3}
    df = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], "vec_id long, embedding array<float>, copies string").repartition(3)
    assert {r.id: (r.n_links, r.component_id) for r in near_vectors(df).collect()} == _plain(rows)


def test_without_usable_vectors(spark):
    df = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, near_vectors(df).collect())) == [(1, 0, 1), (2, 0, 2)]
    assert near_vectors(df.limit(0)).collect() == []
