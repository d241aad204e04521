"""Ordered computations per key that stay bounded when one key is hot.

Rows are cut into segments of at most ``span`` consecutive ``seq`` values.
Because ``seq`` is unique, a segment holds at most ``span`` rows whatever its
key, so a key holding a third of all rows is spread over many segments.  Per
segment totals are small (one row per key and segment), their prefix over a
key's segments is a cheap window, and the exact running value of a row is
that prefix plus a window inside its own segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default segment width in seq units: bounds the rows one task sorts per key.
DEFAULT_SPAN = 1 << 20


def segment_of(seq: Column, span: int) -> Column:
    return F.floor(seq / F.lit(int(span))).cast("bigint")


def running_totals(df: DataFrame, keys: list[str], order: str, sums: dict[str, Column],
                   span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``_n`` (running row count) and one running sum per entry of ``sums``,
    over rows of the same ``keys`` with ``order`` up to and including the row.

    One window pass over ``(keys, segment)`` gives each row its running values
    inside its segment; a segment's totals are its last row's values, prefixed
    over the key's segments (a small table) and added back.  Both uses read
    the same columns of the same shuffle, so the input is shuffled once.
    """
    seg = "_seg"
    d = df.withColumn(seg, segment_of(F.col(order), span))
    for name, expr in sums.items():
        d = d.withColumn(f"_v_{name}", expr)
    upto = Window.partitionBy(*keys, seg).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = d.select(
        *d.columns, F.count(F.lit(1)).over(upto).alias("_ln"),
        *[F.coalesce(F.sum(f"_v_{n}").over(upto), F.lit(0)).alias(f"_l_{n}") for n in sums])
    # A segment's totals are its last row's running values, read from the same columns.
    per_seg = local.groupBy(*keys, seg).agg(
        F.max("_ln").alias("_seg_n"), *[F.max_by(f"_l_{n}", "_ln").alias(f"_seg_{n}") for n in sums])
    before = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_seg.select(
        *keys, seg,
        F.coalesce(F.sum("_seg_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_seg_{n}").over(before), F.lit(0)).cast(per_seg.schema[f"_seg_{n}"].dataType).alias(f"_off_{n}") for n in sums])
    out = local.join(offsets, [*keys, seg], "inner").withColumn("_n", F.col("_off_n") + F.col("_ln"))
    for n in sums:
        out = out.withColumn(n, F.col(f"_off_{n}") + F.col(f"_l_{n}"))
    drop = [seg, "_ln", "_seg_n", "_off_n"] + [f"_{p}_{n}" for n in sums for p in ("v", "l", "seg", "off")]
    return out.drop(*drop)


def running_max_before(df: DataFrame, order: str, value: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Add ``_max_before``: the greatest ``value`` over all rows with a smaller ``order``.

    A global ordered scan done as: per-segment maxima, a prefix maximum over
    the (few) segments, then a window inside each segment.
    """
    seg = "_seg"
    d = df.withColumn(seg, segment_of(F.col(order), span))
    per_seg = d.groupBy(seg).agg(F.max(value).alias("_seg_max"))
    before = Window.orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_seg.select(seg, F.max("_seg_max").over(before).alias("_off_max"))
    inside = Window.partitionBy(seg).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = d.join(offsets, seg, "inner")
    prev_inside = F.max(value).over(inside)
    best = F.when(prev_inside.isNull(), F.col("_off_max")).when(
        F.col("_off_max").isNull(), prev_inside).otherwise(F.greatest(prev_inside, F.col("_off_max")))
    return joined.withColumn("_max_before", best).drop(seg, "_off_max")


def ordered_collect(df: DataFrame, keys: list[str], order: str, value: Column,
                    span: int = DEFAULT_SPAN, name: str = "values") -> DataFrame:
    """Per ``keys``, the array of ``value`` in ascending ``order``.

    Each key's rows are first collected and sorted per ``seq`` segment (at most
    ``span`` rows each, spread over tasks), and only the already sorted segment
    arrays are concatenated per key.
    """
    seg = "_seg"
    d = df.withColumn(seg, segment_of(F.col(order), span))
    per_seg = d.groupBy(*keys, seg).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), value.alias("_v")))).alias("_part"))
    per_key = per_seg.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(seg), F.col("_part")))).alias("_parts"))
    return per_key.select(*keys, F.transform(F.flatten(F.transform("_parts", lambda p: p["_part"])),
                                             lambda e: e["_v"]).alias(name))
