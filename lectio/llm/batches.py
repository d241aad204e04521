"""Small helpers for Arrow steps over texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are handled in slices of about this many bytes, so that the arrays made
# for a slice stay small whatever the batch holds.  A longer text is a slice of its own.
SLICE_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches where the texts of ``column`` reach ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)


def split_words(text: str | None) -> list[bytes]:
    """Words are runs of characters other than the space and U+0009 to U+000D."""
    return text.encode().split() if text else []


def hash_words(words: Iterable[bytes], count: int = -1) -> np.ndarray:
    """A 64-bit fingerprint of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, count)


def mix(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """One 64-bit name for each pair of 64-bit values; order counts."""
    with np.errstate(over="ignore"):
        x = a * np.uint64(0x9E3779B97F4A7C15) + np.asarray(b).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """An Arrow list column with ``sizes[i]`` of ``values`` in row i."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), pa.array(values))


def texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator works on, under fixed names, whatever else the table holds."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
