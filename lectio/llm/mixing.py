"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks of equal length.  A target weight
gives every block a release time and a deadline; at each slot of the schedule the
released block with the earliest deadline is next.  Up to any slot, each source
is then less than one block away from its exact share.

Weights are whole parts of a period, after which the schedule repeats, so one
period is worked out for the sources and every block finds its slot by a lookup.
A source that runs out leaves its slots empty and the others keep their pace.
Everything is DataFrame work, and no source is ordered in one task: documents are
ranked inside segments of bounded size.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectio.operators.common import stage_table

PERIOD = 1000
# A few documents, so that small tables are mixed too.
BLOCK_CHARS = 10_000
SEGMENT_DOCUMENTS = 10_000
# Default weights: a source's share of the text to this power, which lifts small sources.
SMOOTHING = 0.7


def whole_parts(weights: dict[str, float], period: int) -> dict[str, int]:
    """Split ``period`` slots by weight, at least one for each source, by largest remainder."""
    spare, total = period - len(weights), sum(weights.values()) or 1
    exact = {s: spare * w / total for s, w in weights.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s))[: period - sum(parts.values())]:
        parts[s] += 1
    return parts


def period_schedule(spark: SparkSession, parts: dict[str, int]) -> DataFrame:
    """``source, nth, slot``: the slot of each source's nth block in one period."""
    period = sum(parts.values())
    # A block is released when its share of the period begins and due when it ends.
    waiting = [(0, s, 0) for s in sorted(parts)]
    released: list[tuple[int, str, int]] = []
    turns = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, nth = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(nth + 1) * period // parts[source]), source, nth))
        _, source, nth = heapq.heappop(released)
        turns.append((source, nth, slot))
        if nth + 1 < parts[source]:
            heapq.heappush(waiting, ((nth + 1) * period // parts[source], source, nth + 1))
    return spark.createDataFrame(turns, "source string, nth long, slot long")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS,
                period: int = PERIOD) -> DataFrame:
    """``doc_id, source, n_chars, block, slot, place`` for every document.

    Reading in order of ``slot`` and ``place`` gives the mixture.  ``weights`` are
    relative and name the sources to favour; others, or all without it, weigh
    their smoothed share of the text.  As no document is dropped, a source of
    weight 0 still gets one block in each period.  A null source is the source ``""``, a null
    or empty text has length 0, copies are placed like any document, and an empty
    table gives no rows.  ``docs`` needs ``doc_id, source, text``.
    """
    return _placed(docs, weights, block_chars, period).drop("text_id")


def _text_id() -> Column:
    """What tells documents without an id apart; null for all others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text", "source"))


def _placed(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = BLOCK_CHARS, period: int = PERIOD) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select("doc_id", _text_id().alias("text_id"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    rows = stage_table(rows, "mixing-documents")
    sizes = rows.groupBy("source").agg(F.count("*").alias("n"), F.sum("n_chars").alias("chars")).collect()
    if not sizes:
        return rows.selectExpr("*", "0L as block", "0L as slot", "0L as place")
    total = sum(r.chars for r in sizes) or 1
    shares = {r.source: (weights or {}).get(r.source, max(r.chars / total, 1e-9) ** SMOOTHING) for r in sizes}
    parts = whole_parts(shares, max(period, 10 * len(shares)))
    plan = F.broadcast(period_schedule(spark, parts))  # one row for each slot of the period
    known = F.broadcast(spark.createDataFrame([(r.source, -(-r.n // SEGMENT_DOCUMENTS), parts[r.source]) for r in sizes],
                                              "source string, segments long, parts long"))
    shuffled = F.xxhash64("doc_id", "text_id", F.lit("order"))
    cut = rows.join(known, "source").withColumn("segment", F.pmod(F.xxhash64("doc_id", "text_id"), F.col("segments")))
    before = Window.partitionBy("source").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy("source", "segment").agg(F.sum("n_chars").alias("held")).select(
        "source", "segment", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "segment").orderBy(shuffled, "doc_id", "text_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = cut.withColumn("ahead", F.coalesce(F.sum("n_chars").over(inside), F.lit(0))).join(offsets, ["source", "segment"])
    placed = placed.withColumn("at", F.col("offset") + F.col("ahead")).withColumn("block", F.expr(f"at div {block_chars}"))
    return placed.withColumn("nth", F.expr("block % parts")).join(plan, ["source", "nth"]).select(
        "doc_id", "text_id", "source", "n_chars", "block",
        (F.expr("block div parts") * sum(parts.values()) + F.col("slot")).alias("slot"), F.expr(f"at % {block_chars}").alias("place"))


def mixed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a training order that mixes the sources."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` sorted into the mixture, all of them; equal texts without an id stand together."""
    order = _placed(docs).groupBy("doc_id", "text_id").agg(F.min(F.struct("slot", "place")).alias("at"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("own_id"), _text_id().alias("own_text"))
    return rows.join(order, rows["own_id"].eqNullSafe(order["doc_id"]) & rows["own_text"].eqNullSafe(order["text_id"])).orderBy(
        "at", "own_id", "own_text").select("row.*")
