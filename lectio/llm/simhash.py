"""Near-duplicate documents by SimHash, matched at the anchors of a covering code.

Every document gets a 64-bit fingerprint by majority over its shingle hashes.  To
find fingerprints that differ in few bits without comparing all pairs, 46 of the
bits are read as two words of the perfect binary Golay code.  Its codewords, the
anchors, cover every word within 3 bits.  Two fingerprints within the threshold
have one between them, at most half the threshold (rounded up) from each, so both
are sent to every anchor that covers something that near: the covering radius
plus half the threshold, about ten anchors of 2**24 for two bits.  Fingerprints
are compared only where they share an anchor, and equal ones only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.llm.batches import lists, slices, texts_by_id
from lectio.operators.common import stage_table
from lectio.operators.graph import link_components

HASH_SEED = 42
GOLAY_GENERATOR, GOLAY_BITS, GOLAY_RADIUS = 0b101011100011, 23, 3


def _shingle_hashes(text: str | None, size: int) -> list[int]:
    """XXH64 of every run of ``size`` lower-cased words, or of the whole text if it has fewer."""
    words = text.encode().lower().split() if text else []  # bytes lower A-Z alone
    if not words:
        return []
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(size, len(words))
    return [xxhash.xxh64_intdigest(joined[a:b - 1], HASH_SEED) for a, b in zip(starts, starts[size:], strict=False)]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each group of ``sizes[i]`` hashes, the bits set in over half of them."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Eight one-byte counters per word; a byte counts up to 255 hashes, so groups are added in parts.
    parts = (sizes[full] + 254) // 255
    begin = np.cumsum(sizes[full]) - sizes[full]
    first = np.cumsum(parts) - parts
    cuts = np.repeat(begin, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    for shift in range(8):
        ones = np.add.reduceat((hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101), cuts)
        counts = np.add.reduceat(ones.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            over = 2 * counts[:, byte] > sizes[full]
            out[full] |= over.astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def _fingerprint(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes = [_shingle_hashes(t, shingle_words) for t in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, hashes), np.int64, len(hashes))
            flat = np.fromiter((h for doc in hashes for h in doc), np.uint64, int(sizes.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(majority_bits(flat, sizes).view(np.int64))], ["doc_id", "fingerprint"])
    return run


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and the high 11 bits of a word, and the error that each remainder tells."""
    def remainder(word: int) -> int:
        for bit in range(GOLAY_BITS - 1, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_GENERATOR << (bit - 11)
        return word
    error = np.zeros(2048, np.int64)
    for weight in range(1, GOLAY_RADIUS + 1):
        for bits in combinations(range(GOLAY_BITS), weight):
            pattern = sum(1 << b for b in bits)
            error[remainder(pattern)] = pattern
    return (np.array([remainder(w) for w in range(4096)]), np.array([remainder(w << 12) for w in range(2048)]), error)


def nearest_anchor(prints: np.ndarray) -> np.ndarray:
    """The pair of codewords that covers the low 46 bits of each fingerprint."""
    low, high, error = _golay()
    out = np.zeros(prints.shape, np.int64)
    for shift in (0, GOLAY_BITS):
        word = (prints >> np.uint64(shift)).astype(np.int64) & (2**GOLAY_BITS - 1)
        out |= (word ^ error[low[word & 4095] ^ high[word >> 12]]) << shift
    return out


def _cover(max_bits: int):
    near = [sum(1 << b for b in bits) for n in range((max_bits + 1) // 2 + 1) for bits in combinations(range(2 * GOLAY_BITS), n)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = np.array(near, np.uint64)
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                prints = part["fingerprint"].to_numpy().view(np.uint64)
                anchors = np.sort(nearest_anchor(prints[:, None] ^ flips), axis=1)
                new = np.ones(anchors.shape, bool)
                new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
                yield pa.RecordBatch.from_arrays([part["fingerprint"], part["first"], lists(anchors[new], new.sum(axis=1))],
                                                 ["fingerprint", "first", "anchors"])
    return run


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked when their fingerprints differ in ``max_bits`` bits or
    fewer; ``component_id`` is the least id that links reach, the document's own
    if it has none.  A null, empty or blank text has fingerprint 0, which links
    like any other; texts shorter than a shingle are one shingle.  Ids must be
    unique whole numbers; other columns are ignored; an empty table gives none.
    """
    prints = stage_table(texts_by_id(docs, id_col, text_col).mapInArrow(
        _fingerprint(shingle_words), "doc_id long, fingerprint long"), "simhash-prints")
    distinct = stage_table(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    covered = stage_table(distinct.mapInArrow(
        _cover(max_bits), "fingerprint long, first long, anchors array<long>").select(
        "fingerprint", "first", F.explode("anchors").alias("anchor")), "simhash-anchors")
    left, right = (covered.select("anchor", F.col("fingerprint").alias(f"print_{s}"), F.col("first").alias(s)) for s in ("src", "dst"))
    near = (left["anchor"] == right["anchor"]) & (F.col("src") < F.col("dst")) & (
        F.bit_count(F.col("print_src").bitwiseXOR(F.col("print_dst"))) <= max_bits)
    groups = link_components(left.join(right, near).select("src", "dst"))
    named = stage_table(distinct.join(groups, distinct["first"] == groups["id"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")), "simhash-groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint, as 16 hex digits, and the near-copy group of every document."""
    groups = simhash_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document, by id, of each near-copy group, and all that have no id."""
    later = simhash_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti")
