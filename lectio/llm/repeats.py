"""Passages that a document shares with an earlier one, found by recompression.

A text is compressed the same way wherever it stands: equal neighbouring words
become one run symbol, then a few rounds replace neighbouring symbols by a pair
symbol, choosing pairs by the symbols' own names.  A name is a fingerprint of
what the symbol stands for, so all executors name alike without asking each
other, and equal passages get equal symbols except near their ends.

0. Texts equal as a whole are found by a fingerprint, and only the first goes on.
1. Spark counts every symbol's first and last document.  Symbols of one document
   alone cannot lie in a shared passage, which rules out nearly all of the text.
2. Only windows whose complete symbols are all shared are looked up by a 96-bit
   fingerprint of their words, again by their first document.
3. The words under windows that an earlier document holds are removed.

Copies are never paired: every step groups by symbol or window with partial
aggregation, and popular ones join from both sides' shuffles, where adaptive
execution can split them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.llm.batches import hash_words, lists, mix, slices, split_words, texts_by_id
from lectio.operators.common import stage_table

ROUNDS = 7
# A symbol of this many words is left as it is by later rounds, so that it and
# the context that shaped it fit into a window.
LONGEST_SYMBOL = 16
# Shorter ones are common by chance and tell little; a window without a longer one is looked up anyway.
SHORTEST_SYMBOL = 3


class Symbols:
    """Symbols over the words of several texts laid end to end, a wall word after each.

    ``low`` and ``high`` bound the words that decided a symbol: wherever these
    words stand, the same symbol results.
    """

    def __init__(self, words: np.ndarray, walls: np.ndarray):
        n = len(words)
        wall = np.zeros(n, bool)
        wall[walls] = True
        head = np.ones(n, bool)
        head[1:] = (words[1:] != words[:-1]) | wall[1:] | wall[:-1]
        start = np.flatnonzero(head)
        end = np.append(start[1:], n)
        name, wall = mix(words[start], end - start), wall[start]
        low, high = start - 1, end + 1
        for _ in range(ROUNDS):
            free = (end - start < LONGEST_SYMBOL) & ~wall
            opens = free & (name >> np.uint64(63) == 1)
            closes = free & ~opens
            pair = np.append(opens[:-1] & closes[1:], False)
            second = np.append(False, pair[:-1])
            # A symbol left single was decided by the neighbour that it could have joined.
            ahead, behind = np.flatnonzero((opens & ~pair)[:-1]), np.flatnonzero((closes & ~second)[1:]) + 1
            new_low, new_high = low.copy(), high.copy()
            for own, other in ((ahead, ahead + 1), (behind, behind - 1)):
                new_low[own] = np.minimum(new_low[own], low[other])
                new_high[own] = np.maximum(new_high[own], high[other])
            joined = np.flatnonzero(pair)
            name[joined] = mix(name[joined], name[joined + 1])
            end[joined] = end[joined + 1]
            new_low[joined] = np.minimum(low[joined], low[joined + 1])
            new_high[joined] = np.maximum(high[joined], high[joined + 1])
            left = ~second
            name, start, end, low, high, wall = (x[left] for x in (name, start, end, new_low, new_high, wall))
        self.name, self.start, self.low, self.high = name, start, low, high
        self.telling = ~wall & (end - start >= SHORTEST_SYMBOL)


def _lay_out(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all words with a wall after each text, the first word and the wall of each text."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    walls = np.cumsum(sizes + 1) - 1
    hashes = hash_words(chain.from_iterable([*w, b""] for w in words), int(walls[-1]) + 1)
    return hashes, walls - sizes, walls


def _complete(found: Symbols, begins: np.ndarray, walls: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The telling symbols that some window of one text decides alone, and the text of each symbol."""
    text = np.searchsorted(walls, found.start)
    inside = found.telling & (found.low >= begins[text]) & (found.high <= walls[text])
    return inside & (found.high - found.low <= window), text


def _holding(found: Symbols, chosen: np.ndarray, window: int, count: int) -> np.ndarray:
    """For each word, how many of the ``chosen`` symbols the window starting there decides alone."""
    begin = np.bincount(np.maximum(found.high[chosen] - window, 0), minlength=count + 1)
    end = np.bincount(found.low[chosen] + 1, minlength=count + 1)
    return np.cumsum(begin[:count] - end[:count])


def _name_symbols(window: int):
    """A fingerprint of all words, and the symbol names, of each document that holds a window.

    Name 0 says that some window, as in a long run of one word, holds no symbol.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            split = [split_words(t) for t in batch["text"].to_pylist()]
            words, begins, walls = _lay_out(split)
            found = Symbols(words, walls)
            use, text = _complete(found, begins, walls, window)
            bare = np.flatnonzero(_holding(found, use, window, len(words)) == 0)
            of = np.searchsorted(walls, bare)
            bare = np.unique(of[bare + window <= walls[of]])
            use &= (walls - begins >= window)[text]
            names = np.append(found.name[use], np.zeros(len(bare), np.uint64)).view(np.int64)
            pairs = np.unique(np.rec.fromarrays([np.append(text[use], bare), names]))
            sizes = pa.array(walls - begins)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], sizes, pa.array([xxhash.xxh3_128_digest(b" ".join(w)) for w in split]),
                 lists(pairs.f1, np.bincount(pairs.f0, minlength=len(walls)))],
                ["doc_id", "n_words", "whole", "names"]).filter(pc.greater_equal(sizes, window))
    return run


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.full(count, b, np.uint64)) for b in (base, pow(base, -1, 2**64)))


def _window_hashes(words: np.ndarray, at: np.ndarray, window: int, base: int) -> np.ndarray:
    """Fingerprints of the windows of ``words`` that start at ``at``."""
    up, down = _powers(base, 1 << int(len(words)).bit_length())
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])])
        return (sums[at + window] - sums[at]) * down[at]


def _find_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, begins, walls = _lay_out([split_words(t) for t in batch["text"].to_pylist()])
            found = Symbols(words, walls)
            use, text = _complete(found, begins, walls, window)
            shared = batch["shared"]
            owner = np.repeat(np.arange(len(walls)), pc.list_value_length(shared).to_numpy(zero_copy_only=False))
            flat = shared.flatten()
            known = mix(flat.field("name").to_numpy().view(np.uint64), owner)
            order = np.argsort(known)
            known = np.append(known[order], np.uint64(0))
            own = mix(found.name, text)
            at = np.searchsorted(known[:-1], own)
            hit = known[at] == own
            possible = np.zeros(len(words), bool)
            for side in ("earlier", "later"):
                held = np.append(flat.field(side).to_numpy(zero_copy_only=False)[order], False)
                bad = use & ~(hit & held[at])
                # A window that holds a whole unshared symbol is not a copy.
                possible |= _holding(found, bad, window, len(words)) == 0
            position = np.flatnonzero(possible)
            of = np.searchsorted(walls, position)
            fits = position + window <= walls[of]
            position, of = position[fits], of[fits]
            first = _window_hashes(words, position, window, 0x2545F4914F6CDD1D)
            second = _window_hashes(mix(words, 1), position, window, 0x5851F42D4C957F2D) >> np.uint64(32)
            sizes = np.bincount(of, minlength=len(walls))
            full = pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], lists((position - begins[of]).astype(np.int32), sizes),
                 lists(first.view(np.int64), sizes), lists(second.astype(np.uint32).view(np.int32), sizes)],
                ["doc_id", "text", "position", "first", "second"])
            yield full.filter(pa.array(sizes > 0))
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc, text, positions in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "positions")), strict=True):
                words = split_words(text)
                starts = np.unique(positions)
                edge = np.zeros(len(words) + 1, np.int64)
                edge[starts] += 1
                edge[starts + window] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
                rows.append((doc, len(words), int(gone.sum()), kept.decode()))
            ids, sizes, removed, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """What is left of each document that repeats an earlier one.

    A word goes if some ``window`` consecutive words around it also stand, as a
    sequence, in a document with a smaller id.  Returns ``doc_id, n_words,
    n_removed, kept_text`` (kept words joined by one space) for the documents
    that lose words; all others stay whole.  Null and empty texts and texts
    under ``window`` words lose nothing, repeats inside one document count only
    where an earlier document holds them too, and an empty table gives no rows.
    Ids are whole numbers, each of one text.  A repeated row gives no further row;
    other columns are ignored.
    """
    texts = texts_by_id(docs, id_col, text_col)
    named = stage_table(texts.mapInArrow(_name_symbols(window), "doc_id long, n_words long, whole binary, names array<long>"), "repeat-symbols")
    # Copies of a whole text lose every word and need no search; the first of them stands for all.
    first = stage_table(named.groupBy("whole").agg(F.min("doc_id").alias("first"), F.any_value("names").alias("names")), "repeat-texts")
    copies = named.select("doc_id", "n_words", "whole").join(first.select("whole", "first"), "whole").where("doc_id > first").select("doc_id", "n_words").distinct()
    uses = first.select(F.col("first").alias("doc_id"), F.explode("names").alias("name"))
    spread = uses.groupBy("name").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    shared = uses.join(stage_table(spread, "repeat-shared"), "name").groupBy("doc_id").agg(F.collect_list(
        F.struct("name", F.expr("lo < doc_id").alias("earlier"), F.expr("hi > doc_id").alias("later"))).alias("shared"))
    # The join has brought repeated rows together; one of them is searched.
    windows = stage_table(texts.join(shared, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "shared").mapInArrow(
        _find_windows(window), "doc_id long, text string, position array<int>, first array<long>, second array<int>"),
        "repeat-windows")
    each = windows.select("doc_id", F.inline(F.arrays_zip("position", "first", "second")))
    origin = each.groupBy("first", "second").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    copied = each.join(stage_table(origin, "repeat-origins"), ["first", "second"]).where("doc_id > lo").groupBy(
        "doc_id").agg(F.collect_list("position").alias("positions"))
    cut = windows.select("doc_id", "text").join(copied, "doc_id").select("doc_id", "text", "positions").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_text string")
    return cut.union(copies.select("doc_id", "n_words", "n_words", F.lit("")))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = [split_words(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(w) for w in words], pa.int64()),
             pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words])], ["doc_id", "n_words", "whole_sha256"])


def removed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier documents, and a digest of the words kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    cut = repeated_passages(docs).select("doc_id", "n_removed", F.sha2("kept_text", 256).alias("cut_sha256"))
    whole = texts_by_id(docs, "doc_id", "text").mapInArrow(_digest, "doc_id long, n_words long, whole_sha256 string")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut from ``text``; documents that were all repeats go."""
    cut = repeated_passages(docs)
    kept = cut["kept_text"]
    new = {"text": F.coalesce(kept, docs["text"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(kept.isNull(), docs["n_chars"]).otherwise(F.length(kept))
    return docs.join(cut, docs["doc_id"] == cut["doc_id"], "left").where(kept.isNull() | (kept != "")).select(
        *(new.get(c, docs[c]).alias(c) for c in docs.columns))
