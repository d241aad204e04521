"""Removed passages against a plain search over all windows."""

from __future__ import annotations

import random
import re

import pytest

from lectio.llm.repeats import repeated_passages, without_repeats

WINDOW = 50


def _plain(docs: dict[int, str | None]) -> dict[int, tuple[int, str]]:
    seen: dict[tuple, int] = {}
    out = {}
    for i in sorted(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", docs[i] or "")
        gone = [False] * len(words)
        for p in range(len(words) - WINDOW + 1):
            key = tuple(words[p:p + WINDOW])
            if seen.setdefault(key, i) < i:
                gone[p:p + WINDOW] = [True] * WINDOW
        if any(gone):
            out[i] = sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g)
    return out


def _documents() -> dict[int, str | None]:
    """Made-up texts with shared, nested, periodic and edited passages."""
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    text = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    passages = [text(n) for n in (49, 50, 51, 80, 200, 400)]
    docs: dict[int, str | None] = {1: None, 2: "", 3: " \n ", 4: "short text"}
    for i in range(5, 60):
        parts = text(rnd.randrange(80))
        for _ in range(rnd.randrange(3)):
            p = rnd.choice(passages)
            a = rnd.randrange(len(p) // 2)
            parts += p[a:] + text(rnd.randrange(5))
        docs[i] = " ".join(parts)
    docs |= {60: docs[30], 61: docs[30], 62: "same " * 130, 63: "x " + "same " * 70, 64: "a b " * 60, 65: "b a " * 55 + "c",
             66: "é ü " * 60, 67: "é\u00a0ü\n" * 51, 68: " ".join(passages[5] * 2)}
    return docs


@pytest.mark.parametrize("partitions", [5, 60])
def test_removed_words_match_a_plain_search(spark, partitions):
    docs = _documents()
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(partitions)
    got = {r.doc_id: (r.n_removed, r.kept_text) for r in repeated_passages(table).collect()}
    assert got == _plain(docs)


def test_empty_table_and_other_columns(spark):
    table = spark.createDataFrame([], "doc_id long, text string, kept_text string, n_chars long")
    assert without_repeats(table).collect() == []
    text = " ".join(f"t{i}" for i in range(60))
    rows = [(1, text, None, 9), (2, text, "b", 9), (3, "tail " + text, "c", 9), (4, None, "d", None)]
    kept = without_repeats(spark.createDataFrame(rows, table.schema))
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect())) == [(1, text, None, 9), (3, "tail", "c", 4), (4, None, "d", None)]


def test_repeated_rows_stay_as_many(spark):
    text = " ".join(f"t{i}" for i in range(60))
    rows = [(1, text), (1, text), (2, text), (2, text), (3, "tail " + text), (3, "tail " + text), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, without_repeats(docs).collect())) == [(1, text), (1, text), (3, "tail"), (3, "tail"), (4, None), (4, None)]
