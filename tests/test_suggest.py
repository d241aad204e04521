"""Subject suggestions: exact scores on small rows and held-out accuracy."""

from __future__ import annotations

import math
import random
import re

from lectio.operators import suggest as sg

VOCAB = {"astro": ["planet", "orbit", "telescope", "galaxy", "comet"],
         "music": ["melody", "rhythm", "guitar", "chorus", "tempo"],
         "money": ["market", "budget", "price", "trade", "bank"]}
NOISE = ["people", "story", "world", "idea", "school", "future", "change"]


def _talks(n, seed):
    """Made-up talk texts: subject words mixed with shared noise words, plus odd rows."""
    rnd = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        subject = rnd.choice(sorted(VOCAB))
        words = rnd.sample(VOCAB[subject], 3) + rnd.sample(NOISE, 3)
        if i % 7 == 0:
            words.append(rnd.choice(VOCAB[rnd.choice(sorted(VOCAB))]))
        rows.append((f"t{i}", " ".join(w.upper() if rnd.random() < 0.2 else w for w in words) + " !!"))
        labels.append((f"t{i}", subject))
    rows += [("empty", ""), ("nulltext", None), ("short", "an of to")]
    return rows, labels


def test_held_out_accuracy(spark):
    rows, labels = _talks(300, 1)
    texts = spark.createDataFrame(rows, "id string, text string")
    train_ids = {i for i, _ in labels if int(i[1:]) % 4 != 0}
    lab = spark.createDataFrame([x for x in labels if x[0] in train_ids], "id string, subject string")
    tokens = sg.talk_tokens(texts)
    held = texts.select("id").filter(~texts.id.isin(sorted(train_ids)))
    top = {r.id: r.subject for r in sg.score_talks(held, tokens, sg.train_subject_model(tokens, lab), k=1).collect()}
    truth = {i: s for i, s in labels if i not in train_ids}
    accuracy = sum(top[i] == s for i, s in truth.items()) / len(truth)
    assert accuracy >= 0.9, accuracy
    assert {"empty", "nulltext", "short"} <= set(top)


def test_scores_equal_direct_computation(spark):
    """Every token counts for every subject, also where the two were never seen together."""
    rows, labels = _talks(40, 2)
    texts = spark.createDataFrame(rows, "id string, text string")
    lab = spark.createDataFrame(labels, "id string, subject string")
    tokens = sg.talk_tokens(texts)
    got = {(r.id, r.subject): r.score for r in
           sg.score_talks(texts.select("id"), tokens, sg.train_subject_model(tokens, lab), k=9).collect()}
    toks = {i: {w for w in re.split(r"\W+", (t or "").lower()) if w} for i, t in rows}
    n, expect = len(labels), {}
    for s in VOCAB:
        own = [i for i, v in labels if v == s]
        rest = [i for i, v in labels if v != s]
        for i in toks:
            score = math.log((len(own) + 1) / (len(rest) + 1))
            for t in toks[i]:
                inside, outside = sum(t in toks[j] for j in own), sum(t in toks[j] for j in rest)
                if inside + outside:
                    score += math.log((inside + 1) / (len(own) + 2)) - math.log((outside + 1) / (n - len(own) + 2))
            expect[i, s] = score
    assert got.keys() == expect.keys()
    assert all(abs(got[k] - expect[k]) < 1e-6 for k in expect)


def test_tokens_of_different_talks_are_not_compared(spark):
    tokens = sg.talk_tokens(spark.createDataFrame([("1", "Sea sea, deep SEA"), ("2", "sea"), ("3", None)], "id string, text string"))
    assert sorted(map(tuple, tokens.collect())) == [("1", "deep"), ("1", "sea"), ("2", "sea")]
    assert "Aggregate" not in tokens._jdf.queryExecution().executedPlan().toString()
