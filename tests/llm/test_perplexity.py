"""Text statistics against plain versions, and the language model against its definition."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from lectio.llm.perplexity import ORDER, _codes, _models, kneser_ney, quality_measures, quality_verdicts, surprise, text_statistics


def _plain(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_statistics_match_plain_counts():
    rnd = random.Random(4)
    texts = ["", " \n\n", "a", "a a a a", "é ü\x85b # é <b>\r\n# é\r\n\r\n", "x\ny\nx\n x\nx"] + [
        "".join(rnd.choice(["a", "b", "ü", " ", " ", "\n", "*", "\t"]) for _ in range(rnd.randrange(120))) for _ in range(60)]
    found = text_statistics(texts)
    assert [tuple(map(int, row)) for row in zip(*found.values(), strict=True)] == [_plain(t) for t in texts]


def _plain_probability(texts: list[str], n: int = ORDER):
    """Modified Kneser-Ney by its definition: a function of the bytes before, and the next byte."""
    start = b"\n" * (n - 1)
    counts = {n: Counter(raw[i:i + n] for raw in (start + t.encode() for t in texts) for i in range(len(raw) - n + 1))}
    for k in range(n - 1, 0, -1):
        counts[k] = Counter(gram[-k:] for gram in {g[-k - 1:] for g in counts[n]})
    cuts = {}
    for k, uses in counts.items():
        often = [max(sum(c == i for c in uses.values()), 1) for i in range(1, 5)]
        y = often[0] / (often[0] + 2 * often[1])
        cuts[k] = [min(max(i - (i + 1) * y * often[i] / often[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]

    def probability(before: bytes, last: bytes) -> float:
        k = len(before) + 1
        lower = probability(before[1:], last) if before else 1 / 256
        after = {g: c for g, c in counts[k].items() if g[:-1] == before}
        if not after:
            return lower
        cut = lambda c: cuts[k][min(c, 3) - 1]
        own = after.get(before + last, 0)
        return (own - (cut(own) if own else 0) + sum(map(cut, after.values())) * lower) / sum(after.values())
    return probability


def _prose(rnd: random.Random, words: int = 120) -> str:
    known = "the and river morning children weather friends thought better went down with had they were of a in to".split()
    return " ".join(rnd.choice(known) for _ in range(words)) + "."


def test_surprise_follows_the_definition(spark):
    texts = ["a banana and a bandana", "anna ran", "", "é bê", "a banana"]
    counted = Counter(_codes(texts)[0].tolist())
    rows = spark.createDataFrame([("x", g, c) for g, c in counted.items()], "lang string, gram long, uses long")
    entries = kneser_ney(rows)
    plain = _plain_probability(texts)
    asked = ["a bandana ran", "zz top", "", "é"]
    expect = []
    for t in asked:
        raw = b"\n" * (ORDER - 1) + t.encode()
        expect.append(-sum(math.log(plain(raw[i:i + ORDER - 1], raw[i + ORDER - 1:i + ORDER])) for i in range(len(t.encode()))))
    assert np.allclose(surprise(asked, _models(entries.toArrow())["x"]), expect)
    model = _models(entries.toArrow())["x"]
    for before in (b"\n\n\n\n", b"bana", b"qqqq", b"qqan"):
        follow = np.array([int.from_bytes(before + bytes([b])) for b in range(256)], np.uint64)
        assert abs(np.exp(model.log_probability(follow)).sum() - 1) < 1e-9


def test_damaged_texts_leave_the_band(spark):
    # The damage is made up for the test.
    rnd = random.Random(6)
    prose = [_prose(rnd) for _ in range(150)]
    words = prose[1].split()
    damaged = [
        "%%$ QX9 || zq## " * 30,
        prose[1].upper(),
        " | ".join(words),
        " ".join("".join(rnd.sample(w, len(w))) for w in words),
        " ".join("".join(rnd.choices("#$%xq7", k=5)) if rnd.random() < 0.4 else w for w in words),
        "".join(rnd.sample(prose[1], len(prose[1]))),
        None, "",
    ]
    texts = [*prose, *damaged, prose[0]]
    docs = spark.createDataFrame([(i if i != 3 else None, t, "en", "x") for i, t in enumerate(texts)] + [(0, prose[0], "en", "y"), (999, "## ||", None, "z")],
                                 "doc_id long, text string, lang string, perplexity string")
    whole = quality_measures(docs).collect()
    assert sorted(r.doc_id for r in whole if not r.in_band) == [150 + i for i in range(len(damaged))]
    assert len(whole) == len(texts) + 2
    # A model too large for one task gives the same result.
    in_parts = quality_measures(docs, part_entries=500).collect()
    shape = lambda rows: sorted((r.doc_id or -1, r.n_words, r.in_band, round(r.perplexity or 0, 9)) for r in rows)
    assert shape(in_parts) == shape(whole)
    assert quality_measures(docs.limit(0)).collect() == []


def test_verdicts_of_a_table_folder(spark, scratch):
    rnd = random.Random(2)
    texts = [_prose(rnd) for _ in range(40)] + ["too short", "same words again " * 40, None, "the river went down " + "#$% " * 100, _prose(rnd, 1_000_000)]
    spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in quality_verdicts(spark, scratch).collect()}
    assert [i for i, r in sorted(got.items()) if r.base_failed] == [40, 41, 42, 43, 44]
    assert [i for i, r in sorted(got.items()) if r.kept] == list(range(40))
    assert got[44].n_words == 1_000_000
