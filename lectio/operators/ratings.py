"""The rating endpoint: decoding requests, validating them and folding votes
into each talk's running mean.

The endpoint updates ``(avg, n)`` per vote as ``avg = r((avg*n + x)/(n+1))``,
``n = n+1``, where ``r`` rounds to one decimal from the exact binary value with
exact halves to even.  So the mean depends on the order of votes, but only of a
talk's first ones: a vote moves the mean by at most ``10/(n+1)``, and from ``n = 200``
on that is less than half a tenth and is always rounded away.  The fold therefore
replays at most ``SETTLED`` votes of a talk, as one array expression, and every later
vote is answered from its place in the log.  A hot talk costs no task more than any
other.  Only a stored mean outside the rating scale (corrupt state) takes longer to
settle, about 20 votes for each unit that it lies off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectio.functions import labels as L
from lectio.functions.requests import double_field, parse_objects, string_field
from lectio.functions.rounding import TenthsGrid, round_binary_half_even
from lectio.functions.text import is_blank
from lectio.operators.common import join_spread, talk_ids
from lectio.operators.segments import DEFAULT_SPAN, running_totals

# After so many votes, no vote moves a mean that is a tenth from 0 to 10.
SETTLED = 202
# The least doubles that round up to 0.1, 0.2, ... 10.0.
ROUNDS_UP = TenthsGrid(0, 100).thresholds


# --- decoding and validation ---------------------------------------------------

def decode_rating_requests(raw: DataFrame) -> DataFrame:
    """Typed ``(seq, received_at, talk_id, rating, malformed)``, one row per seq.

    Bodies are decoded where they are read and copies are removed afterwards,
    so the shuffle that drops redelivered copies moves a few typed fields
    rather than raw bodies (copies decode identically).

    Malformed: not exactly one JSON object, ``id`` neither string nor null, or
    ``rating`` neither number nor null (a quoted number is malformed).
    """
    return decode_rating_requests_stream(raw).distinct()


def decode_rating_requests_stream(raw: DataFrame) -> DataFrame:
    """Row-wise decoding that keeps redelivered copies (usable on a stream)."""
    kinds = parse_objects(raw, ["seq", "received_at"], keys=("id", "rating"))
    malformed = (F.col("_v").isNull() | ~F.col("_k_id").isin("absent", "null", "string")
                 | ~F.col("_k_rating").isin("absent", "null", "number"))
    return kinds.select(
        "seq", "received_at",
        F.when(~malformed, string_field(F.col("_v"), "id")).alias("talk_id"),
        F.when(~malformed, double_field(F.col("_v"), "rating")).alias("rating"),
        malformed.alias("malformed"))


def validate_rating_requests(decoded: DataFrame, talks: DataFrame) -> DataFrame:
    """First failing check wins: malformed, missing field, out of range, unknown talk."""
    known = talk_ids(talks, "_known_id")
    d = decoded.join(known, decoded["talk_id"] == known["_known_id"], "left")
    status = (F.when(F.col("malformed"), L.MALFORMED)
              .when(is_blank(F.col("talk_id")) | F.col("rating").isNull(), L.MISSING_FIELD)
              .when((F.col("rating") < L.MIN_RATING) | (F.col("rating") > L.MAX_RATING), L.OUT_OF_RANGE)
              .when(F.col("_known_id").isNull(), L.NOT_FOUND)
              .otherwise(L.OK))
    return d.select("seq", "talk_id", "rating", status.alias("status"))


# --- the fold ----------------------------------------------------------------------

def round_mean(mean: Column) -> Column:
    """``round_binary_half_even`` by comparison with the rounding thresholds."""
    def one(m: Column) -> Column:
        tenths = F.floor(m * 10).cast("int")
        up = F.coalesce(m >= F.get(F.lit(ROUNDS_UP), tenths), F.lit(False)).cast("int")
        return F.when(m.between(0, 10), (tenths + up) / F.lit(10.0)).otherwise(round_binary_half_even(m))
    return F.transform(F.array(mean), one)[0]  # evaluates the mean once


def _starting(state: DataFrame) -> DataFrame:
    """Each talk's mean and number of votes before the log, and how many votes settle it."""
    start = F.coalesce("avg_rating", F.lit(0.0))
    farthest = F.greatest(F.lit(10.0), F.abs(start - 1), F.abs(start - 10))
    return state.select(F.col("id").alias("talk_id"), start.alias("start_avg"), F.coalesce("num_votes", F.lit(0)).cast("bigint").alias("start_votes"),
                        F.ceil(20 * farthest + 2).alias("settled"))


def _first_votes(votes: DataFrame, starting: DataFrame) -> DataFrame:
    """``talk_id, first``: the votes that settle each talk's mean, in order.  Spark keeps no more of a talk in any task."""
    placed = lambda rows: rows.withColumn("_n", F.row_number().over(Window.partitionBy("talk_id").orderBy("seq")))
    columns = ["talk_id", "seq", "rating"]
    first = placed(votes.select(*columns)).where(F.col("_n") <= SETTLED).select(*columns)
    slow = starting.where(F.col("settled") > SETTLED).select("talk_id", "settled")
    if not slow.isEmpty():
        more = placed(votes.select(*columns).join(slow, "talk_id")).where(F.col("_n").between(SETTLED + 1, F.col("settled")))
        first = first.union(more.select(*columns))
    return first.groupBy("talk_id").agg(F.array_sort(F.collect_list(F.struct("seq", "rating"))).alias("first"))


def _folded(votes: DataFrame, state: DataFrame) -> DataFrame:
    """For each voted talk its start, the ``receipts`` of its first votes in order, and how many were ``replayed``."""
    starting = _starting(state)
    joined = _first_votes(votes, starting).join(starting, "talk_id", "left").withColumns(
        {"start_avg": F.coalesce("start_avg", F.lit(0.0)), "start_votes": F.coalesce("start_votes", F.lit(0)).cast("bigint")})

    def replay(done: Column, vote: Column) -> Column:
        old = F.coalesce(F.get(done, F.size(done) - 1)["new_avg"], F.col("start_avg"))
        count = F.col("start_votes") + F.size(done)
        mean = (old * count + vote["rating"]) / (count + 1).cast("double")
        return F.concat(done, F.array(F.struct(vote["seq"].alias("seq"), old.alias("old_avg"), round_mean(mean).alias("new_avg"), (count + 1).alias("total_votes"))))

    none = F.array().cast("array<struct<seq: bigint, old_avg: double, new_avg: double, total_votes: bigint>>")
    return joined.select("talk_id", "start_avg", "start_votes", F.size("first").alias("replayed"), F.aggregate("first", none, replay).alias("receipts"))


def rating_receipts(votes: DataFrame, state: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """For every accepted vote ``(seq, talk_id, rating)``: the mean before and after it and the new vote total.

    Talks start from ``state (id, avg_rating, num_votes)``, or from ``(0, 0)`` without one.
    """
    folded = _folded(votes, state)
    early = folded.select("talk_id", F.inline("receipts")).select("seq", "talk_id", "old_avg", "new_avg", "total_votes")
    settled = folded.select("talk_id", "start_votes", "replayed", F.element_at("receipts", -1)["new_avg"].alias("mean"))
    placed = running_totals(votes.select("seq", "talk_id"), ["talk_id"], "seq", {}, span).where(F.col("_n") > SETTLED)
    late = join_spread(placed, settled, "talk_id", by="seq").where(F.col("_n") > F.col("replayed"))
    return early.union(late.select("seq", "talk_id", "mean", "mean", (F.col("start_votes") + F.col("_n")).cast("bigint")))


def fold_states(votes: DataFrame, state: DataFrame) -> DataFrame:
    """Fold accepted votes ``(seq, talk_id, rating)`` into starting states ``(id, avg_rating, num_votes)``.

    Returns per voted talk ``id, start_avg, start_votes, avg_rating, num_votes, applied``.
    """
    folded = _folded(votes, state)
    applied = votes.groupBy("talk_id").agg(F.count(F.lit(1)).alias("applied"))
    return folded.join(applied, "talk_id").select(
        F.col("talk_id").alias("id"), "start_avg", "start_votes", F.element_at("receipts", -1)["new_avg"].alias("avg_rating"),
        (F.col("start_votes") + F.col("applied")).alias("num_votes"), "applied")


def final_states(receipts: DataFrame) -> DataFrame:
    """``id, avg_rating, num_votes`` of every talk that was voted: its last receipt."""
    last = receipts.groupBy("talk_id").agg(F.max_by(F.struct("new_avg", "total_votes"), F.col("seq")).alias("_last"))
    return last.select(F.col("talk_id").alias("id"), F.col("_last.new_avg").alias("avg_rating"),
                       F.col("_last.total_votes").alias("num_votes"))


def request_outcomes(validated: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per request: accepted ones with their receipt, others with nulls.

    Receipts exist exactly for the accepted requests, so the outcome table is a
    union of the two disjoint parts rather than a join on seq.
    """
    ok = receipts.select("seq", "talk_id", F.lit(L.OK).alias("status"), "old_avg", "new_avg", "total_votes")
    other = validated.filter(F.col("status") != L.OK).select(
        "seq", "talk_id", "status", F.lit(None).cast("double").alias("old_avg"),
        F.lit(None).cast("double").alias("new_avg"), F.lit(None).cast("bigint").alias("total_votes"))
    return ok.unionByName(other)


def update_ratings(catalog: DataFrame, finals: DataFrame) -> DataFrame:
    """Overwrite ``avg_rating`` and ``num_votes`` of talks present in ``finals``; never insert."""
    f = finals.select(F.col("id").alias("_fid"), F.col("avg_rating").alias("_favg"),
                      F.col("num_votes").alias("_fn"))
    joined = catalog.join(f, catalog["_id"] == f["_fid"], "left")
    return joined.select(*[
        (F.when(F.col("_fid").isNotNull(), F.col("_favg")).otherwise(F.col("avg_rating")).alias(c)
         if c == "avg_rating" else
         F.when(F.col("_fid").isNotNull(), F.col("_fn")).otherwise(F.col("num_votes")).alias(c)
         if c == "num_votes" else F.col(c))
        for c in catalog.columns])
