"""Whitening of vectors: leading principal components with unit variance.

Spark sums the covariance of all vectors, a table of one row and column for each
dimension.  Its leading eigenvalues are isolated by spectrum slicing: the matrix is
brought to tridiagonal form, and the number of negative pivots in the LDL' factors of
``T - s I`` counts the eigenvalues below ``s``.  Rayleigh quotient iteration, which
converges cubically, then finds each eigenvalue with its vector, and counts on either
side certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 32
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``Q' matrix Q``, and the orthogonal ``Q``, by reflections."""
    t, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(t) - 2):
        v = t[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            t[k + 1:] -= 2 * np.outer(v, v @ t[k + 1:])
            t[:, k + 1:] -= 2 * np.outer(t[:, k + 1:] @ v, v)
            q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift: the positive pivots of ``T - s I = L D L'``."""
    tiny = EPS * EPS * max(1e-200, np.abs(diagonal).max(), np.abs(off).max(initial=0))
    pivot, above = np.ones_like(shifts), np.zeros(len(shifts), int)
    for d, e in zip(diagonal, np.concatenate([[0.0], off]), strict=True):
        pivot = d - shifts - e * e / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    diagonal, off, q = tridiagonal(matrix)
    padded = np.abs(np.concatenate([[0.0], off, [0.0]]))
    radius = padded[:-1] + padded[1:]
    low, high = (diagonal - radius).min(), (diagonal + radius).max()
    scale = max(abs(low), abs(high))
    if not scale:
        return np.zeros(wanted), np.eye(len(matrix))[:, :wanted]
    rank = np.arange(1, wanted + 1)
    lows, highs = np.full(wanted, low - EPS * scale), np.full(wanted, high + EPS * scale)

    def slice_once() -> None:
        middle = (lows + highs) / 2
        inside = count_above(diagonal, off, middle) >= rank
        lows[inside], highs[~inside] = middle[inside], middle[~inside]

    def isolated() -> np.ndarray:
        """An interval that holds its own eigenvalue alone, or is as narrow as doubles allow."""
        alone = (count_above(diagonal, off, lows) == rank) & (count_above(diagonal, off, highs) == rank - 1)
        return alone & (highs - lows < 1e-3 * scale) | (highs - lows <= 8 * EPS * scale)

    while not isolated().all():
        slice_once()

    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    values, vectors, rnd = np.empty(wanted), np.empty((len(t), wanted)), np.random.default_rng(0)
    for k in range(wanted):
        done = vectors[:, :k]

        def solve(shift: float, start: np.ndarray) -> np.ndarray:
            try:
                x = np.linalg.solve(t - shift * np.eye(len(t)), start)
            except np.linalg.LinAlgError:
                x = np.linalg.solve(t - (shift + 4 * EPS * scale) * np.eye(len(t)), start)
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= done @ (done.T @ x)
            return x / np.linalg.norm(x)

        for _ in range(50):
            x = rnd.normal(size=len(t))
            for _ in range(3):  # towards the interval's own eigenvalue, whatever the start
                x = solve((lows[k] + highs[k]) / 2, x)
            value = x @ t @ x
            for _ in range(8):
                if np.linalg.norm(t @ x - value * x) <= 4 * EPS * scale:
                    break
                x = solve(value, x)
                value = x @ t @ x
            margin = 64 * EPS * scale
            counts = count_above(diagonal, off, np.array([value - margin, value + margin]))
            if counts[0] >= k + 1 > counts[1]:
                break
            # It went to a neighbour; a narrower interval starts nearer.
            for _ in range(8):
                slice_once()
        else:
            raise ArithmeticError(f"eigenvalue {k + 1} could not be certified")
        values[k], vectors[:, k] = value, x
    return values, q @ vectors


@dataclass(frozen=True)
class Whitening:
    """Sums over ``n`` fitted vectors, and the components of their covariance."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the distance of whole-numbered rows from their mean, exactly."""
        return self.n * rows - self.sums

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) / self.n @ (self.axes / np.sqrt(self.values))


def _rows(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _total(vectors: DataFrame, part) -> np.ndarray:
    """The sum of ``part(rows)`` over all batches, a table of bounded size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_rows(batch["vector"])).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["cell", "value"])

    kind = "long" if part(np.ones((1, 1), np.int64)).dtype == np.int64 else "double"
    cells = vectors.select("vector").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy()


def covariance(vectors: DataFrame, n: int, centred) -> np.ndarray:
    """The covariance of ``centred(rows)``, whose means are zero, with divisor ``n``."""
    def products(rows: np.ndarray) -> np.ndarray:
        x = centred(rows)
        return x.T @ x
    total = _total(vectors, products)
    return total.reshape(int(len(total) ** 0.5), -1) / n


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all of ``vectors``, whose ``vector`` holds whole numbers (long) and has one length; None without any.

    Directions in which the vectors do not vary have no component.
    """
    totals = _total(vectors, lambda rows: np.concatenate([[len(rows)], rows.sum(axis=0)]))
    if not len(totals):
        return None
    n, sums = int(totals[0]), totals[1:]
    table = covariance(vectors, n, lambda rows: (n * rows - sums[:rows.shape[1]]) / n)
    values, axes = leading_eigenpairs(table, min(components, len(table)))
    varied = values > len(table) * 64 * EPS * max(values.max(), 0)
    return Whitening(n, sums, values[varied], axes[:, varied], values[varied] / max(np.trace(table), EPS))


def _project(model: Whitening):
    # Squares are added as whole numbers; beyond 64 bits Python's own are used.
    def deviation(centred: np.ndarray) -> list[int | None]:
        if np.abs(centred).max(initial=0) ** 2.0 * centred.shape[1] < 2.0**62:
            return (centred * centred).sum(axis=1).tolist()
        exact = (sum(int(x) * int(x) for x in row) for row in centred)
        return [d if d < 2**63 else None for d in exact]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch["vector"])
                yield pa.RecordBatch.from_arrays([batch["id"], pa.array(deviation(model.centred(rows)), pa.int64()),
                                                  pa.array(list(model.apply(rows)), pa.list_(pa.float64()))], ["id", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id, deviation, whitened`` for ``vectors (id, vector)``.

    ``deviation`` is the exact sum of squares of ``n`` times the distance from the mean,
    null if it exceeds a long.  ``whitened`` has one number for each component.
    """
    return vectors.mapInArrow(_project(model), f"id {dict(vectors.dtypes)['id']}, deviation long, whitened array<double>")


def whole_numbers(vector: Column) -> Column:
    """Components in steps of 1/64, as whole numbers from a million on."""
    return F.transform(vector, lambda c: F.floor(64 * c.cast("double")) + 1_000_000)


def usable_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, vector`` of all rows but those whose vector is null or empty, or holds a null or non-finite component.

    Should lengths differ, the most frequent one counts (the shorter of two), and the others are left out.
    """
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(F.forall("vector", number) & (F.size("vector") > 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each embedding and component, with the share of variance that the component explains and how far
    the whitened vectors' covariance is from the identity."""
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    vectors = usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).withColumn("vector", whole_numbers(F.col("vector")))
    model = fit_whitening(vectors, components)
    if model is None or not len(model.values):
        kinds = "component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], f"vec_id {dict(vectors.dtypes)['id']}, {kinds}")
    error = float(np.abs(covariance(vectors, model.n, model.apply) - np.eye(len(model.values))).max())
    shares = F.array(*map(F.lit, model.explained.tolist()))
    rows = whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("id", F.col("at") + 1, F.lit(model.n).cast("long"), "deviation", "whitened", F.get(shares, F.col("at")), F.lit(error)).toDF(*names)
