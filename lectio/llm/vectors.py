"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length one, so a cosine of at least the threshold is a
distance of at most epsilon.  They are sorted by the grid cells, epsilon wide, of
their leading principal coordinates, and the sequence is cut into intervals.  Two
intervals meet only if their boxes lie within epsilon of each other; a meeting
halves the longer interval again and again, skips parts that are provably too far
apart, and compares the rest exactly.

Exact copies are folded into one vector beforehand.  A meeting reports how many
vectors each one links to and one link for each group it finds, never all pairs,
so large groups of near copies stay cheap to pass on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.operators.common import stage_table
from lectio.operators.graph import link_components

INTERVAL = 4096
LEAF = 512
GRID_DIMENSIONS = 4
BOX_DIMENSIONS = 16


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    flat = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            unit = unit_rows(batch["vector"])
            unit = np.hstack([np.ones((len(unit), 1)), unit])
            total = unit.T @ unit if total is None else total + unit.T @ unit
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "value"])


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """The leading principal axes of ``vector``, one a column, from summed products (one row for each pair of dimensions)."""
    sums = vectors.select("vector").mapInArrow(_moments, "cell long, value double").groupBy("cell").agg(
        F.sum("value").alias("value")).orderBy("cell").toPandas()["value"].to_numpy()
    table = sums.reshape(int(sqrt(len(sums))), -1)
    mean = table[0, 1:] / table[0, 0]
    return np.linalg.eigh(table[1:, 1:] / table[0, 0] - np.outer(mean, mean))[1][:, ::-1][:, :BOX_DIMENSIONS]


def _order(axes: np.ndarray, epsilon: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = np.floor(unit_rows(batch["vector"]) @ axes[:, :GRID_DIMENSIONS] / epsilon).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["copies"], batch["vector"], pa.array(list(cells))],
                                                 ["id", "copies", "vector", "cells"])
    return run


def _cut(axes: np.ndarray):
    """Number the intervals of each sorted partition, and add each vector's box coordinates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = 0
        for batch in batches:
            if batch.num_rows:
                at = np.arange(row, row + batch.num_rows)
                row += batch.num_rows
                place = list((unit_rows(batch["vector"]) @ axes).astype(np.float64))
                yield pa.RecordBatch.from_arrays([batch["part"], pa.array(at // INTERVAL), pa.array(at % INTERVAL), batch["id"],
                                                  batch["copies"], batch["vector"], pa.array(place)],
                                                 ["part", "piece", "row", "id", "copies", "vector", "place"])
    return run


def _labels(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of the rows and columns that ``near`` joins: each gets the least row number in its group."""
    rows, columns = near.shape
    of_row = np.arange(rows)
    while True:
        of_column = np.where(near, of_row[:, None], rows).min(axis=0)
        new = np.minimum(of_row, np.where(near, of_column, rows).min(axis=1))
        if (new == of_row).all():
            return of_row, of_column
        of_row = new


class Meeting:
    """The join of two intervals of the sequence, or of one with itself."""

    def __init__(self, a: pd.DataFrame, b: pd.DataFrame, threshold: float):
        self.a, self.b, self.threshold = a, b, threshold
        self.reach = 2 - 2 * threshold + 1e-9
        self.itself = a is b
        self.unit, self.place = {}, {}
        for side, part in (("a", a), ("b", b)):
            self.unit[side] = unit_rows(pa.array(part["vector"]))
            self.place[side] = np.stack(part["place"].to_numpy())
        self.rough = {side: u.astype(np.float32) for side, u in self.unit.items()}
        self.linked = {"a": np.zeros(len(a), np.int64), "b": np.zeros(len(b), np.int64)}
        self.links: list[np.ndarray] = []

    def join(self, a: slice, b: slice) -> None:
        if self.itself and b.start < a.start:
            return  # met the other way round
        place_a, place_b = self.place["a"][a], self.place["b"][b]
        gap = np.maximum(0, np.maximum(place_a.min(0) - place_b.max(0), place_b.min(0) - place_a.max(0)))
        if (gap * gap).sum() > self.reach:
            return
        longest = max(a.stop - a.start, b.stop - b.start)
        if longest <= LEAF:
            self.compare(a, b)
            return
        half = lambda s: [s] if s.stop - s.start <= LEAF else [
            slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)]
        for part_a in half(a):
            for part_b in half(b):
                self.join(part_a, part_b)

    def compare(self, a: slice, b: slice) -> None:
        # Single precision rules out nearly all; what is left is decided in double precision.
        rough = self.rough["a"][a] @ self.rough["b"][b].T >= self.threshold - 1e-4
        if self.itself and a == b:
            np.fill_diagonal(rough, False)
        rows, columns = np.flatnonzero(rough.any(1)), np.flatnonzero(rough.any(0))
        if not len(rows):
            return
        near = (self.unit["a"][a][rows] @ self.unit["b"][b][columns].T >= self.threshold) & rough[np.ix_(rows, columns)]
        rows, columns = rows + a.start, columns + b.start
        self.linked["a"][rows] += near @ self.b["copies"].to_numpy()[columns]
        if not (self.itself and a == b):
            self.linked["b"][columns] += self.a["copies"].to_numpy()[rows] @ near
        of_row, of_column = _labels(near)
        ids_a, ids_b = self.a["id"].to_numpy(), self.b["id"].to_numpy()
        lead = np.append(ids_a[rows], -1)
        found = of_column < len(rows)
        self.links += [np.stack([ids_a[rows], lead[of_row]], 1), np.stack([ids_b[columns][found], lead[of_column[found]]], 1)]

    def result(self) -> pd.DataFrame:
        self.join(slice(0, len(self.a)), slice(0, len(self.b)))
        if self.itself:
            counts = [(self.a["id"], self.linked["a"] + self.linked["b"])]
        else:
            counts = [(self.a["id"], self.linked["a"]), (self.b["id"], self.linked["b"])]
        links = np.concatenate([*self.links, np.empty((0, 2), np.int64)])
        links = links[links[:, 0] != links[:, 1]]
        found = pd.concat([pd.DataFrame({"id": i, "other": i, "linked": n}) for i, n in counts])
        return pd.concat([found[found["linked"] > 0], pd.DataFrame({"id": links[:, 0], "other": links[:, 1], "linked": 0})])


def _meet(threshold: float):
    def run(both: pd.DataFrame) -> pd.DataFrame:
        first, second = (both[both["side"] == s].sort_values("row") for s in (0, 1))
        return Meeting(first, second if len(second) else first, threshold).result()
    return run


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """``id, n_links, component_id`` for every vector.

    Two vectors are linked when their cosine is at least ``threshold``.  Vectors
    that are null, empty or zero, hold a null or non-finite component, or differ
    in length from most are linked to none.  Copies are linked to each other.
    ``component_id`` is the least id that links reach.  Ids must be unique whole
    numbers; other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = rows.where(F.forall("vector", number) & F.exists("vector", lambda x: x != 0))
    size = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if not size:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    usable = usable.where(F.size("vector") == size.n)
    distinct = stage_table(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "vector-distinct")
    axes, epsilon = principal_axes(distinct), sqrt(2 - 2 * threshold)

    cells = [f"cells[{i}]" for i in range(min(GRID_DIMENSIONS, size.n))]
    ordered = distinct.selectExpr("first as id", "copies", "vector").mapInArrow(
        _order(axes, epsilon), f"id long, copies long, {_declared(distinct)}, cells array<long>")
    keys = [F.expr(c) for c in cells] + [F.col("id")]
    parts = max(1, -(-distinct.count() // INTERVAL))
    sequence = stage_table(ordered.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).select(
        F.spark_partition_id().alias("part"), "id", "copies", "vector").mapInArrow(
        _cut(axes), f"part int, piece long, row long, id long, copies long, {_declared(distinct)}, place array<double>"), "vector-sequence")

    # Boxes of the intervals, one row each, meet through the cells of the first coordinate.
    dimensions = min(BOX_DIMENSIONS, size.n)
    boxes = sequence.groupBy("part", "piece").agg(
        F.array(*(F.min(F.col("place")[i]) for i in range(dimensions))).alias("low"),
        F.array(*(F.max(F.col("place")[i]) for i in range(dimensions))).alias("high"))
    boxes = stage_table(boxes, "vector-boxes")
    reach = boxes.withColumn("cell", F.explode(F.expr(f"sequence(floor(low[0] / {epsilon}), floor(high[0] / {epsilon}))")))
    side = lambda name, df: df.select("cell", F.struct("part", "piece").alias(name), F.col("low").alias(f"low_{name}"), F.col("high").alias(f"high_{name}"))
    gap = """aggregate(zip_with(zip_with(low_a, high_b, (x, y) -> x - y), zip_with(low_b, high_a, (x, y) -> x - y),
             (x, y) -> greatest(x, y, 0D)), 0D, (s, x) -> s + x * x)"""
    wider = reach.withColumn("cell", F.explode(F.expr("array(cell - 1, cell, cell + 1)")))
    meetings = side("a", reach).join(side("b", wider), "cell").where(
        F.expr(f"a <= b and {gap} <= {epsilon**2 + 1e-9}")).select("a", "b").distinct()
    meetings = stage_table(meetings, "vector-meetings")

    ends = meetings.select("a", "b", F.lit(0).alias("side"), F.col("a").alias("own")).union(
        meetings.where("a <> b").select("a", "b", F.lit(1), "b"))
    drawn = sequence.withColumn("own", F.struct("part", "piece")).join(ends, "own")
    met = stage_table(drawn.select("a", "b", "side", "row", "id", "copies", "vector", "place").groupBy("a", "b").applyInPandas(
        _meet(threshold), "id long, other long, linked long"), "vector-links")
    linked = met.where("linked > 0").groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = link_components(met.where("id <> other").selectExpr("id as src", "other as dst"))
    named = stage_table(distinct.join(linked, distinct["first"] == linked["id"], "left").drop("id").join(
        groups, F.col("first") == groups["id"], "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id")), "vector-groups")
    found = usable.join(named, "vector").select("id", "n_links", "component_id")
    return rows.select("id").join(found, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _declared(df: DataFrame) -> str:
    return f"vector {dict(df.dtypes)['vector']}"


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one kept of its group."""
    found = near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
