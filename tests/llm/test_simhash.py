"""Fingerprints, anchors and groups against plain versions."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from lectio.llm.simhash import nearest_anchor, simhash_groups, without_near_copies


def _plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_groups_match_a_plain_comparison(spark):
    rnd = random.Random(2)
    docs: dict[int, str | None] = {0: None, 1: "", 2: "\n", 3: "One", 4: "one", 5: "É two", 6: "é two", 7: "a b c"}
    for i in range(8, 90):
        words = (docs[rnd.randrange(8, i)] or "").split() if i > 20 and rnd.random() < 0.7 else [
            f"w{rnd.randrange(500)}" for _ in range(rnd.choice((5, 100, 700)))]
        if words and rnd.random() < 0.7:
            words[rnd.randrange(len(words))] = f"e{i}"
        docs[i] = " ".join(words)
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in simhash_groups(rows).collect()}
    prints = {i: _plain_print(t) for i, t in docs.items()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    groups = _plain_groups(prints)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(docs) - 20


def test_anchors_cover_within_the_radius():
    prints = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    off = np.bitwise_xor(nearest_anchor(prints), (prints & np.uint64(2**46 - 1)).astype(np.int64))
    assert np.bitwise_count(off & (2**23 - 1)).max() == np.bitwise_count(off >> 23).max() == 3


def test_empty_table_and_other_columns(spark):
    schema = "doc_id long, text string, fingerprint string, anchor int"
    assert without_near_copies(spark.createDataFrame([], schema)).collect() == []
    kept = without_near_copies(spark.createDataFrame([(2, "a b c", None, 1), (1, "A b c", "x", 1), (3, "z", "y", 2)], schema))
    assert sorted(map(tuple, kept.collect())) == [(1, "A b c", "x", 1), (3, "z", "y", 2)]


def test_documents_without_an_id_stay(spark):
    rows = [(None, "a b c"), (None, "a b c"), (2, "a b c"), (1, "A b c"), (None, "only here"), (None, None)]
    kept = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, [r for r in rows if r[0] != 2]))
