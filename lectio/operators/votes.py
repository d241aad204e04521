"""The student vote log: validation and summaries of accepted votes.

An accepted vote has a non-empty talk id and a rating in [1, 10]; redelivered
copies (same ``seq``) count once.  Means are rounded to one decimal from the
exact binary value with exact halves going up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectio.functions import labels as L
from lectio.functions.rounding import round_binary_half_up
from lectio.functions.text import is_blank
from lectio.operators.common import dedupe_by, join_spread, stage_table, talk_ids, task_count, with_position
from lectio.operators.overlap import BEST, Sizes, most_similar
from lectio.operators.segments import DEFAULT_SPAN, running_max_before, running_totals

# Talks with more voters are not gathered in one task.
MANY_VOTERS = 100_000
# Pairs of talks of one student that one task counts.
PAIRS_PER_TASK = 10_000_000


def utc_day(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def rating_check(talk_id, rating) -> F.Column:
    """Status of a vote without the talk lookup: missing field, out of range, or ok."""
    return (F.when(is_blank(talk_id) | rating.isNull(), L.MISSING_FIELD)
            .when((rating < L.MIN_RATING) | (rating > L.MAX_RATING), L.OUT_OF_RANGE)
            .otherwise(L.OK))


def accepted_votes(votes: DataFrame) -> DataFrame:
    """Accepted votes, one row per seq."""
    return dedupe_by(votes).filter(rating_check(F.col("talk_id"), F.col("rating")) == L.OK)


def vote_status(votes: DataFrame, talks: DataFrame | None = None) -> DataFrame:
    """Each vote row (copies included) with its status; with ``talks``, unknown
    talk ids are ``not_found``.  Copies of a seq are identical, so they get the
    same status."""
    status = rating_check(F.col("talk_id"), F.col("rating"))
    d = votes
    if talks is not None:
        known = talk_ids(talks, "_known_id")
        d = d.join(known, d["talk_id"] == known["_known_id"], "left")
        status = F.when(status != L.OK, status).when(F.col("_known_id").isNull(), L.NOT_FOUND).otherwise(L.OK)
    return d.select("seq", "ts", "talk_id", "student_id", "rating", status.alias("status"))


def validate_votes(votes: DataFrame, talks: DataFrame | None = None) -> DataFrame:
    """One status per distinct seq; with ``talks``, unknown talk ids are ``not_found``."""
    return vote_status(dedupe_by(votes), talks)


def exact_rating(rating) -> F.Column:
    """An accepted rating as a decimal that holds all its digits, so that sums do not depend on row order."""
    return rating.cast("decimal(18,16)")


def mean_rating(total, votes) -> F.Column:
    """The rounded mean from an exact sum."""
    return round_binary_half_up(total.cast("double") / votes)


def rating_summary(votes: DataFrame) -> DataFrame:
    """Per talk: the rounded mean of accepted votes and their number."""
    acc = accepted_votes(votes)
    return (acc.groupBy("talk_id")
            .agg(F.sum(exact_rating(F.col("rating"))).alias("_sum"), F.count(F.lit(1)).alias("total_votes"))
            .select("talk_id", mean_rating(F.col("_sum"), F.col("total_votes")).alias("avg_rating"),
                    "total_votes"))


def running_rating_summary(votes: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """After every accepted vote, the talk's rounded log mean and vote count."""
    acc = accepted_votes(votes).select("seq", "talk_id", "rating")
    run = running_totals(acc, ["talk_id"], "seq", {"_sum": exact_rating(F.col("rating"))}, span)
    return run.select("seq", "talk_id", mean_rating(F.col("_sum"), F.col("_n")).alias("avg_rating"),
                      F.col("_n").cast("bigint").alias("total_votes"))


def record_votes(votes: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """One outcome per distinct seq, with the running mean and count for ok votes.

    Accepted votes carry their running figures and rejected ones carry nulls;
    the two parts are disjoint by status, so a union (no join on seq) gives
    one row per request.
    """
    d = dedupe_by(votes).select("seq", "talk_id", "rating",
                                rating_check(F.col("talk_id"), F.col("rating")).alias("status"))
    ok = d.filter(F.col("status") == L.OK).select("seq", "talk_id", "rating")
    run = running_totals(ok, ["talk_id"], "seq", {"_sum": exact_rating(F.col("rating"))}, span).select(
        "seq", "talk_id", F.lit(L.OK).alias("status"),
        mean_rating(F.col("_sum"), F.col("_n")).alias("avg_rating"),
        F.col("_n").cast("bigint").alias("total_votes"))
    rejected = d.filter(F.col("status") != L.OK).select(
        "seq", "talk_id", "status", F.lit(None).cast("double").alias("avg_rating"),
        F.lit(None).cast("bigint").alias("total_votes"))
    return run.unionByName(rejected)


def daily_vote_summary(votes: DataFrame) -> DataFrame:
    acc = accepted_votes(votes)
    return (acc.groupBy(utc_day(F.col("ts")).alias("day"), "talk_id")
            .agg(F.count(F.lit(1)).alias("votes"), F.count_distinct("student_id").alias("students"),
                 F.avg("rating").alias("avg_rating")))


def repeat_voters(votes: DataFrame) -> DataFrame:
    acc = accepted_votes(votes).filter(F.col("student_id").isNotNull())
    grouped = acc.groupBy("talk_id", "student_id").agg(
        F.count(F.lit(1)).alias("votes"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.array_sort(F.collect_list(F.struct("seq", "rating"))).alias("_r"))
    return grouped.filter(F.col("votes") >= 2).select(
        "talk_id", "student_id", "votes", "first_seq", "last_seq",
        F.transform("_r", lambda r: r["rating"]).alias("ratings"))


def talks_voted_together(votes: DataFrame, talks: DataFrame, k: int = 6) -> DataFrame:
    """For every talk, the ``k`` others whose voters overlap most with its own.

    ``similarity`` is the share of students with an accepted vote for either talk
    who voted both.  Each talk gets the talk lists of its voters, as short numbers, and
    all that it shares is counted in one place, so no pair of talks is shuffled.  The few
    talks with more than ``MANY_VOTERS`` are counted where the others are.
    """
    accepted = validate_votes(votes).filter((F.col("status") == L.OK) & (F.col("student_id") != ""))
    voters = stage_table(accepted.select("talk_id", "student_id").distinct(), "talk-voters")
    sizes = voters.groupBy("talk_id").agg(F.count(F.lit(1)).alias("n")).join(talk_ids(talks, "talk_id"), "talk_id")
    numbered = with_position(stage_table(sizes.orderBy(F.desc("n"), "talk_id"), "talk-sizes"), "number").withColumn(
        "number", F.col("number").cast("int"))
    by_size = Sizes({r["n"]: r["count"] for r in numbered.groupBy("n").count().collect()})
    large = by_size.above(MANY_VOTERS)

    listed = join_spread(voters, numbered.select("talk_id", "number"), "talk_id", by="student_id").select("student_id", "number")
    lists = stage_table(listed.repartition("student_id").groupBy("student_id").agg(F.sort_array(F.collect_list("number")).alias("others"))
                        .select("others").filter(F.size("others") > 1), "voted-lists")
    length = F.size("others").cast("bigint")
    tasks = (lists.select(F.sum(length * length)).first()[0] or 0) // PAIRS_PER_TASK + 1
    own = lists.select(F.explode(F.filter("others", lambda x: x >= large)).alias("a"), "others")
    best = own.repartition(tasks, "a").sortWithinPartitions("a").mapInArrow(lambda rows: most_similar(rows, by_size, large, k), BEST)
    if large:
        both = lists.select(F.filter("others", lambda x: x < large).alias("others")).select(F.explode("others").alias("a"), "others")
        pairs = both.select("a", F.explode("others").alias("b")).filter("a <> b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
        n = lambda x: numbered.filter(F.col("number") < large).select(F.col("number").alias(x), F.col("n").alias(f"n_{x}"))
        best = best.union(pairs.join(n("a"), "a").join(n("b"), "b").select(
            "a", "b", "shared", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))))
    name = lambda x, y: numbered.select(F.col("number").alias(x), F.col("talk_id").alias(y))
    named = best.join(name("b", "other_id"), "b").join(name("a", "talk_id"), "a")
    order = Window.partitionBy("talk_id").orderBy(F.desc("similarity"), "other_id")
    return named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "talk_id", F.col("rank").cast("int"), "other_id", "shared", "similarity")


def student_activity(votes: DataFrame) -> DataFrame:
    acc = accepted_votes(votes).filter(F.col("student_id").isNotNull())
    return acc.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("talk_id").alias("talks"),
        F.avg("rating").alias("avg_rating"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def vote_status_counts(votes: DataFrame, talks: DataFrame) -> DataFrame:
    """Votes per UTC day and status, and how many raw rows were redeliveries.

    Copies of a seq share day, talk and rating.  Votes are counted per day and talk
    before the talks are looked up, so a talk that draws many votes is a few rows there.
    """
    tasks = task_count(votes)
    checked = votes.repartition(tasks, "seq").select(
        "seq", utc_day(F.col("ts")).alias("day"), "talk_id", rating_check(F.col("talk_id"), F.col("rating")).alias("status"))
    per_seq = checked.groupBy("seq", "day", "talk_id", "status").agg(F.count(F.lit(1)).alias("_copies"))
    per_talk = per_seq.repartition(tasks, "talk_id", "day").groupBy("day", "talk_id", "status").agg(
        F.count(F.lit(1)).alias("votes"), F.sum(F.col("_copies") - 1).alias("redelivered"))
    known = talk_ids(talks, "_known_id")
    found = per_talk.join(known, per_talk["talk_id"] == known["_known_id"], "left")
    status = F.when((F.col("status") == L.OK) & F.col("_known_id").isNull(), L.NOT_FOUND).otherwise(F.col("status"))
    return found.groupBy("day", status.alias("status")).agg(
        F.sum("votes").alias("votes"), F.sum("redelivered").alias("redelivered"))


def late_votes(votes: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Votes whose ts is behind the greatest ts of any vote with a smaller seq."""
    d = dedupe_by(votes).select("seq", "ts", "talk_id")
    scanned = running_max_before(d, "seq", "ts", span)
    late = scanned.filter(F.col("ts") < F.col("_max_before"))
    return late.select("seq", "ts", "talk_id",
                       (F.unix_micros("_max_before") - F.unix_micros("ts")).alias("lateness_us"))


def approx_distinct_voters(votes: DataFrame, lg_k: int = 14) -> DataFrame:
    """Accepted votes per talk and a HyperLogLog estimate of distinct students.

    The sketch of a talk grows with its voters up to ``2**lg_k`` bytes (a standard error
    of 0.8 %), so the many talks with few voters take little memory.
    """
    acc = accepted_votes(votes)
    # Sketches skip empty strings, but not their hashes.
    student = F.when(F.col("student_id").isNotNull(), F.xxhash64("student_id"))
    return acc.groupBy("talk_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(student, lg_k)).cast("double").alias("approx_students"))


def approx_rating_quantiles(votes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per talk, approximate median and 90th percentile of accepted ratings."""
    acc = accepted_votes(votes)
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return acc.groupBy("talk_id").agg(F.count(F.lit(1)).alias("votes"), q.alias("_q")).select(
        "talk_id", "votes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_voted_talks(votes: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Talks drawing at least ``min_share`` of accepted votes, with counts and shares.

    Counts are partial-aggregated per talk before the shuffle, so the hot talks
    cost no more than any other; the total comes from a scalar subquery.
    """
    acc = accepted_votes(votes)
    per_talk = acc.groupBy("talk_id").agg(F.count(F.lit(1)).alias("_n"))
    total = per_talk.select(F.sum("_n")).scalar()
    return (per_talk.select("talk_id", F.col("_n").cast("double").alias("approx_votes"),
                            (F.col("_n") / total).alias("share"))
            .filter(F.col("share") >= min_share))
