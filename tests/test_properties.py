"""Laws the queries obey on the real tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lectio.functions.text import clean_description, trim_unicode
from lectio.registry import QUERIES


def test_results_do_not_depend_on_partitioning(spark, data_root):
    tables = f"{data_root}/odd"
    base = sorted(map(tuple, QUERIES["rating_summary"](spark, tables).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, QUERIES["rating_summary"](spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_cleaning_and_trimming_are_idempotent(spark, data_root):
    details = spark.read.parquet(f"{data_root}/odd/details.parquet")
    once = details.select(clean_description(F.col("description")).alias("d"))
    bad = once.filter((clean_description(F.col("d")) != F.col("d")) | F.col("d").rlike("[\\n\\r\\t]|  "))
    assert bad.count() == 0
    queries = spark.read.parquet(f"{data_root}/odd/search_queries.parquet")
    q = queries.select(trim_unicode(F.col("query")).alias("q"))
    assert q.filter(trim_unicode(F.col("q")) != F.col("q")).count() == 0


def test_subjects_never_empty_and_watch_next_bounded(spark, data_root):
    tables = f"{data_root}/odd"
    assert QUERIES["classify_subjects"](spark, tables).filter(F.size("subjects") == 0).count() == 0
    per_source = QUERIES["watch_next"](spark, tables, k=3).groupBy("source_id").count()
    assert per_source.filter(F.col("count") > 3).count() == 0


def test_every_request_gets_one_status(spark, data_root):
    tables = f"{data_root}/odd"
    for name, table in (("submit_ratings", "rating_requests"), ("assign_videos", "assignment_requests"),
                        ("record_votes", "votes"), ("assign_classroom_talks", "classroom_talk_requests")):
        out = QUERIES[name](spark, tables)
        seqs = Counter(r.seq for r in out.select("seq").collect())
        raw = {r.seq for r in spark.read.parquet(f"{tables}/{table}.parquet").select("seq").collect()}
        assert set(seqs) == raw and max(seqs.values()) == 1, name
        assert out.filter(F.col("status").isNull()).count() == 0


def test_adding_talks_twice_changes_nothing(spark, data_root):
    from lectio.operators import classrooms as cr
    from lectio.sources.tables import Tables
    t = Tables(spark, f"{data_root}/odd")
    outcomes = cr.classroom_talk_outcomes(t.classroom_talk_requests, t.classrooms)
    once = cr.add_assigned_talks(t.classrooms, outcomes).select("classroom_id", F.col("assigned_talks"))
    replay = t.classrooms.join(once.withColumnRenamed("assigned_talks", "_new"), "classroom_id").drop(
        "assigned_talks").withColumnRenamed("_new", "assigned_talks")
    twice = cr.add_assigned_talks(replay, cr.classroom_talk_outcomes(t.classroom_talk_requests, replay))
    assert twice.filter(F.col("talks_added") > 0).count() == 0
    assert sorted(map(tuple, twice.select("classroom_id", "assigned_talks").collect())) == \
        sorted(map(tuple, once.collect()))
