"""Quality rules: repetition checks and perplexity bands by language.

Spark counts the byte n-grams of each language's running text and turns the counts
into modified Kneser-Ney shares.  Texts full of symbols or capitals are scored but
not learnt, or the model would find them usual.  The model grows with the corpus.
It is kept as sorted arrays of n-gram codes, cut into parts of bounded size, of
which a task holds one.  A document whose whole text is more, or less, perplexing than its
language's usual range is rejected: symbol noise, capitals, tables and wrong
languages lie above it, endless repetition below.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.llm.batches import hash_words, mix, slices, split_words
from lectio.operators.common import stage_table

# Bytes in an n-gram.  Its code and a row number fit into 64 bits together.
ORDER = 5
ROW_BITS = 64 - 8 * ORDER
SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Running text has at most these shares of its bytes in symbols and capitals.
MOST_SYMBOLS, MOST_CAPITALS = 0.005, 0.25
# Half the width of a band, in standard deviations estimated from the quartiles.
BAND = 12.0
# A counting task hands its counts on when it holds so many n-grams of a language.
HELD_GRAMS = 2_000_000
# Entries in one part of the model, of 16 bytes each.
PART_ENTRIES = 8_000_000


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, line starts before the first, and the bytes of each text."""
    start = b"\n" * (ORDER - 1)
    raw = [t.encode() for t in texts]
    sizes = np.array([len(r) for r in raw], np.int64)
    joined = np.frombuffer(start + start.join(raw), np.uint8)
    code = np.zeros(len(joined) - ORDER + 1, np.uint64)
    for k in range(ORDER):
        code <<= np.uint64(8)
        code |= joined[k:len(code) + k]
    inside = np.ones(len(code), bool)
    ends = np.cumsum(sizes + ORDER - 1)[:-1]
    for k in range(1, ORDER):
        inside[ends - k] = False
    return code[inside], sizes


def is_running_text(text: str) -> bool:
    """Whether the model learns from ``text``."""
    raw = text.encode()
    held = lambda kind: len(raw) - len(raw.translate(None, kind))
    return held(SYMBOLS) <= MOST_SYMBOLS * len(raw) and held(CAPITALS) <= MOST_CAPITALS * len(raw)


def _sum_by_code(codes: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[first], np.add.reduceat(uses[order], first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def rows(lang: str) -> pa.RecordBatch:
        codes, uses = held.pop(lang)
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(codes)), pa.array(codes.astype(np.int64)), pa.array(uses)], ["lang", "gram", "uses"])

    for batch in slices(batches, "text"):
        for lang, part in _by_language(batch):
            codes = _codes([t for t in part["text"].to_pylist() if is_running_text(t)])[0]
            if len(codes):
                found = np.unique(codes, return_counts=True)
                held[lang] = _sum_by_code(*map(np.concatenate, zip(held[lang], found, strict=True))) if lang in held else found
                if len(held[lang][0]) > HELD_GRAMS:
                    yield rows(lang)
    for lang in list(held):
        yield rows(lang)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in pc.unique(batch["lang"]).to_pylist():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def kneser_ney(counted: DataFrame) -> DataFrame:
    """Modified Kneser-Ney shares from ``counted (lang, gram, uses)``, the counts of n-grams of the highest order.

    Returns ``lang, n, gram, share, rest``.  An n-gram's probability is its
    ``share`` plus the ``rest`` of its context times the probability of the
    n-gram without its first byte.  Rows with ``share`` are n-grams of ``n``
    bytes, rows with ``rest`` are contexts of them, of one byte less.
    """
    low = lambda n: F.col("gram").bitwiseAND(F.expr(f"shiftleft(1L, 8 * ({n})) - 1"))
    # Lower orders count after how many different bytes an n-gram stands, not how often.
    longer = counted.select("lang", F.explode(F.sequence(F.lit(1), F.lit(ORDER - 1))).alias("n"), "gram").select("lang", "n", low("n + 1").alias("gram")).distinct()
    lower = longer.select("lang", "n", low("n").alias("gram")).groupBy("lang", "n", "gram").agg(F.count("*").alias("uses"))
    counts = stage_table(counted.select("lang", F.lit(ORDER).alias("n"), "gram", "uses").unionByName(lower), "ngram-counts")
    often = [F.greatest(F.count_if(F.col("uses") == k), F.lit(1)).alias(f"n{k}") for k in (1, 2, 3, 4)]
    y = "n1 / (n1 + 2 * n2)"
    cuts = counts.groupBy("lang", "n").agg(*often).selectExpr(
        "lang", "n", *(f"least(greatest({k} - {k + 1} * {y} * n{k + 1} / n{k}, 0.1), {k} - 0.1) as cut{k}" for k in (1, 2, 3)))
    cut = F.when(F.col("uses") == 1, F.col("cut1")).when(F.col("uses") == 2, F.col("cut2")).otherwise(F.col("cut3"))
    taken = counts.join(F.broadcast(cuts), ["lang", "n"]).select(  # a few rows for each language
        "lang", "n", "gram", "uses", cut.alias("cut"), F.shiftright("gram", 8).alias("context"))
    contexts = taken.groupBy("lang", "n", "context").agg(F.sum("uses").alias("total"), F.sum("cut").alias("cut_total"))
    shares = taken.join(contexts, ["lang", "n", "context"]).select(
        "lang", "n", "gram", ((F.col("uses") - F.col("cut")) / F.col("total")).alias("share"), F.lit(None).cast("double").alias("rest"))
    return shares.unionByName(contexts.select(
        "lang", "n", F.col("context").alias("gram"), F.lit(None).cast("double").alias("share"), (F.col("cut_total") / F.col("total")).alias("rest")))


class Model(NamedTuple):
    """Sorted codes with their values; a leading 1 bit tells codes of different lengths apart."""
    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rests: np.ndarray

    def log_probability(self, codes: np.ndarray) -> np.ndarray:
        """Of the last byte of each n-gram, after the others."""
        value = np.full(len(codes), 1 / 256)
        for n in range(1, ORDER + 1):
            gram = codes & np.uint64((1 << 8 * n) - 1)
            context = (gram >> np.uint64(8)) | np.uint64(1 << 8 * (n - 1))
            value = _look_up(self.grams, self.shares, gram | np.uint64(1 << 8 * n), 0) + _look_up(self.contexts, self.rests, context, 1) * value
        return np.log(value)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def _models(entries: pa.Table) -> dict[str, Model]:
    """Sorted arrays for each language from rows of ``kneser_ney``."""
    def arrays(rows: pa.Table, value: str, shorter: int) -> tuple[np.ndarray, np.ndarray]:
        rows = rows.filter(pc.is_valid(rows[value]))
        keys = rows["gram"].to_numpy().astype(np.uint64) | np.uint64(1) << (8 * (rows["n"].to_numpy() - shorter)).astype(np.uint64)
        order = np.argsort(keys)
        return keys[order], rows[value].to_numpy()[order]

    by_lang = ((lang, entries.filter(pc.equal(entries["lang"], lang))) for lang in pc.unique(entries["lang"]).to_pylist())
    return {lang: Model(*arrays(rows, "share", 0), *arrays(rows, "rest", 1)) for lang, rows in by_lang}


def _part_of(codes: np.ndarray, parts: int) -> np.ndarray:
    return ((codes >> np.uint64(8)) & np.uint64(0xFFFF)) % np.uint64(parts)


def _model_part(model: DataFrame, part: int, parts: int) -> DataFrame:
    """What n-grams need whose last two context bytes fall to ``part``; shorter contexts go to every part."""
    pair = F.when(F.col("share").isNotNull(), F.shiftright("gram", 8)).otherwise(F.col("gram")).bitwiseAND(F.lit(0xFFFF))
    return model.where((F.col("n") < 3) | (pair % parts == part))


def surprise(texts: list[str], model: Model | None, part: int = 0, parts: int = 1) -> np.ndarray:
    """Minus the log-probability of each text, as far as its n-grams belong to ``part`` of the model."""
    codes, sizes = _codes(texts)
    packed = codes << np.uint64(ROW_BITS) | np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)
    if parts > 1:
        packed = packed[_part_of(codes, parts) == part]
    if not len(packed):
        return np.zeros(len(texts))
    packed.sort()  # each distinct n-gram is looked up once
    codes = packed >> np.uint64(ROW_BITS)
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    known = model.log_probability(codes[first]) if model else np.full(len(first), -np.log(256))
    value = np.repeat(known, np.diff(np.append(first, len(codes))))
    return -np.bincount((packed & np.uint64((1 << ROW_BITS) - 1)).astype(np.int64), value, minlength=len(texts))


def text_statistics(texts: list[str]) -> dict[str, np.ndarray]:
    """Counts of words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    words = [split_words(t) for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), sizes)
    names = mix(hash_words(chain.from_iterable(words), int(sizes.sum())), owner)
    repeated = np.zeros(len(names), bool)
    if len(names) > 2:
        windows = mix(mix(names[:-2], names[1:-1]), names[2:])
        own = np.flatnonzero(owner[:-2] == owner[2:])
        order = own[np.argsort(windows[own])]
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for step in range(3):
            repeated[twice + step] = True
    lines = [[x for x in t.split("\n") if x.strip(" \t\r\x0b\x0c")] for t in texts]
    spaces = b" \t\n\r\x0b\x0c"
    raw = [t.encode() for t in texts]
    return {
        "n_words": sizes,
        "word_chars": np.array([len(t) - len(r) + len(r.translate(None, spaces)) for t, r in zip(texts, raw, strict=True)], np.int64),
        "n_symbols": np.array([len(r) - len(r.translate(None, SYMBOLS)) for r in raw], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": np.bincount(owner, repeated, minlength=len(words)).astype(np.int64),
    }


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
KEY = ("doc_id", "lang", "text_id")


def _measure(shared, parts: int):
    """Statistics of each text, and its surprise as far as the first part of the model tells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for lang, rows in _by_language(batch):
                texts = rows["text"].to_pylist()
                found = text_statistics(texts) | {"n_bytes": np.array([len(t.encode()) for t in texts], np.int64),
                                                  "surprise": surprise(texts, shared.value.get(lang), 0, parts)}
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in KEY), *map(pa.array, found.values())], [*KEY, *found])
    return run


def _score(shared, part: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for lang, rows in _by_language(batch):
                value = surprise(rows["text"].to_pylist(), shared.value.get(lang), part, parts)
                yield pa.RecordBatch.from_arrays([*(rows[c] for c in KEY), pa.array(value)], [*KEY, "more"])
    return run


def quality_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                     band: float = BAND, part_entries: int = PART_ENTRIES) -> DataFrame:
    """``doc_id, lang``, the text statistics, ``perplexity`` (of a byte, over
    the whole text) and ``in_band`` for every document.

    Documents without a language form a language of their own (``""``).  Null and
    empty texts count zero everywhere, have no perplexity and are in no band.
    Where a language has no running text to learn from, all its texts are in the band.
    Equal texts of one language get equal results; other columns are ignored.
    ``part_entries`` bounds what a task holds of the model; a larger model is
    applied part by part, with the same result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                        F.xxhash64(text).alias("text_id"), text.alias("text"))
    counted = texts.select("text", "lang").mapInArrow(_count, "lang string, gram long, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    model = stage_table(kneser_ney(stage_table(counted, "ngrams")), "ngram-model")
    parts = max(1, -(-model.count() // part_entries))
    share = lambda part: docs.sparkSession.sparkContext.broadcast(_models(_model_part(model, part, parts).toArrow()))  # at most about part_entries rows
    key = "doc_id long, lang string, text_id long"
    measured = texts.mapInArrow(_measure(share(0), parts), f"{key}, {', '.join(f'{c} long' for c in STATISTICS)}, n_bytes long, surprise double")
    if parts > 1:
        others = reduce(DataFrame.unionByName, [texts.mapInArrow(_score(share(p), p, parts), f"{key}, more double") for p in range(1, parts)])
        # Copies of a row repeat its values, which a mean passes over.
        others = others.groupBy([F.coalesce("doc_id", F.lit(-1)).alias("doc_id") if c == "doc_id" else F.col(c) for c in KEY]).agg((F.avg("more") * (parts - 1)).alias("more"))
        measured = measured.alias("m").join(others.alias("o"), F.expr("coalesce(m.doc_id, -1) = o.doc_id and m.lang = o.lang and m.text_id = o.text_id")).select(
            *(f"m.{c}" for c in (*KEY, *STATISTICS, "n_bytes")), F.expr("m.surprise + o.more").alias("surprise"))
    measured = stage_table(measured.withColumn("surprise", F.expr("surprise / nullif(n_bytes, 0)")), "quality-measures")
    # Quartiles ignore the noise that the band is meant to reject.
    usual = measured.groupBy("lang").agg(F.percentile_approx("surprise", F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000).alias("q"))
    spread = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.01))
    return measured.join(F.broadcast(usual), "lang").select(
        "doc_id", "lang", *STATISTICS, F.exp("surprise").alias("perplexity"),
        F.coalesce(F.abs(F.col("surprise") - F.col("q")[1]) <= band * spread, F.lit(False)).alias("in_band"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and whether each document passes the repetition rules and its language's perplexity band."""
    found = quality_measures(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *STATISTICS, failed.alias("base_failed"), (~failed & F.col("in_band")).alias("kept"), "perplexity")
