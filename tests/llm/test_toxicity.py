"""Lexicon matching on texts made up for the test, and held-out accuracy on the tables."""

from __future__ import annotations

import random
import time

import pytest

from lectio.llm import toxicity
from lectio.llm.toxicity import LATIN, LOOKALIKES, Matcher, toxic_documents, toxicity_scores, without_toxic


def test_lookalikes_have_one_letter_each():
    assert len(LOOKALIKES) == len(LATIN) == len(set(LOOKALIKES))


def test_matches_fold_and_respect_words_and_exceptions():
    density = Matcher({"idiot": 2.0, "clown": 1.0}).density
    assert density("You 1D10T now") == density("you іdіоt, now") == 200 / 3
    assert density("idiotic clowns") == density("") == density(None) == 0
    assert density("A clown fish. Idiot!") == 50
    assert density("İ idiot") == 100
    assert Matcher({"foul*": 1.0}).density("foulest befoul") == 50
    for lexicon in ({"abcd*": 2.0, "abcd": 3.0}, {"abcd": 3.0, "abcd*": 2.0}):
        assert Matcher(lexicon).density("abcdxyz") == 200 and Matcher(lexicon).density("abcd") == 300


def test_exceptions_match_a_plain_search(monkeypatch):
    """Every term against every phrase, on made-up texts; a long text of hits takes no longer for each."""
    monkeypatch.setattr(toxicity, "EXCEPTIONS", ["clown fish", "a clown", "old idiot box"])
    found, rnd = Matcher({"clown": 1.0, "idiot": 2.0, "fish": 0.5}), random.Random(4)
    weights = {"clown": 1.0, "idiot": 2.0, "fish": 0.5}
    for _ in range(200):
        words = rnd.choices(["a", "clown", "fish", "old", "idiot", "box"], k=12)
        spans = [(i, i + len(p)) for p in (["clown", "fish"], ["a", "clown"], ["old", "idiot", "box"]) for i in range(12) if words[i:i + len(p)] == p]
        total = sum(weights.get(w, 0) for i, w in enumerate(words) if not any(a <= i < b for a, b in spans))
        assert found.density(" ".join(words)) == pytest.approx(100 * total / 12)
    start = time.monotonic()
    assert found.density("clown fish " * 100_000) == 0
    assert time.monotonic() - start < 10


def test_held_out_documents(spark, data_root):
    scored = toxic_documents(spark, f"{data_root}/sf0.01")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    hits = sum(r.toxic == 1 and r.predicted == 1 for r in rows)
    assert sum(r.predicted == 1 for r in rows) - hits <= 1
    assert hits >= 0.7 * sum(r.toxic == 1 for r in rows)


def test_odd_tables(spark):
    schema = "doc_id long, text string, score string, density string"
    none = spark.createDataFrame([], "text string, toxic int")
    assert toxicity_scores(spark.createDataFrame([], schema), none).collect() == []
    docs = spark.createDataFrame([(1, None, None, ""), (2, "", "x", ""), (3, "you idiot", "x", ""), (4, "you idiot", "x", None),
                                  (5, "fine words " * 50_000, "", ""), (None, "you idiot", "", ""), (None, "fine", "", "")], schema)
    labels = spark.createDataFrame([(1, None), (3, 1), (9, 0)], "doc_id long, toxic int")
    assert {r.doc_id: r.text and r.text[:4] for r in without_toxic(docs, labels).collect()} == {1: None, 2: "", 5: "fine", None: "fine"}
