"""Counting how many members the groups of a set share, from the list of groups of each member.

Groups are numbered from 0, the largest first, so the size of a group follows from its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BEST = "a int, b int, shared long, similarity double"


class Sizes:
    """Group sizes by number.  ``counts`` has how many groups there are of each size, so it stays short."""

    def __init__(self, counts: dict[int, int]):
        self.sizes = np.array(sorted(counts, reverse=True), np.int64)
        self.ends = np.cumsum([counts[int(n)] for n in self.sizes], dtype=np.int64)

    def of(self, numbers: np.ndarray) -> np.ndarray:
        return self.sizes[np.searchsorted(self.ends, numbers, "right")]

    def above(self, limit: int) -> int:
        """How many groups are larger than ``limit``: these have the first numbers."""
        return int(self.ends[self.sizes > limit].max(initial=0))


def _run_starts(*sorted_columns: np.ndarray) -> np.ndarray:
    """For each row, the first row of the run of equal rows that it is in."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _leading(a, b, shared, similarity, size_b, k: int) -> pa.RecordBatch:
    """For each ``a``, all that can be among its ``k`` most similar ``b`` in whatever order equals of different size are put."""
    order = np.lexsort((b, -similarity, a))
    a, b, shared, similarity, size_b = (c[order] for c in (a, b, shared, similarity, size_b))
    better = _run_starts(a, similarity) - _run_starts(a)
    equals = np.arange(len(a)) - _run_starts(a, similarity, size_b)
    kept = (better < k) & (equals < k)
    return pa.RecordBatch.from_arrays([pa.array(a[kept].astype(np.int32)), pa.array(b[kept].astype(np.int32)),
                                       pa.array(shared[kept]), pa.array(similarity[kept])], ["a", "b", "shared", "similarity"])


def most_similar(batches: Iterator[pa.RecordBatch], sizes: Sizes, large: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` most similar groups of each group ``a``, from rows ``a, others`` sorted by ``a``, one for each member of ``a``.

    The first ``large`` groups have no rows of their own.  What other groups share with them is given for both.
    """
    def finished(pairs, shared):
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        different = a != b
        a, b, shared = a[different], b[different], shared[different]
        size_a, size_b = sizes.of(a), sizes.of(b)
        similarity = shared / (size_a + size_b - shared)
        yield _leading(a, b, shared, similarity, size_b, k)
        back = b < large
        if back.any():
            yield _leading(b[back], a[back], shared[back], similarity[back], size_a[back], k)

    pairs = shared = np.empty(0, np.int64)  # of the group whose rows may go on in the next batch
    for batch in batches:
        if not batch.num_rows:
            continue
        a, others = batch.column("a").to_numpy().astype(np.int64), batch.column("others")
        seen = np.repeat(a, others.value_lengths().to_numpy()) << 32 | others.flatten().to_numpy()
        new, times = np.unique(seen, return_counts=True)
        pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        shared = np.bincount(place, np.concatenate([shared, times])).astype(np.int64)
        done = np.searchsorted(pairs, a[-1] << 32)
        yield from finished(pairs[:done], shared[:done])
        pairs, shared = pairs[done:], shared[done:]
    yield from finished(pairs, shared)
