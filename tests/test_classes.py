"""Recommendations for classes on small made-up lists."""

from __future__ import annotations

from lectio.operators.recommend import recommend_for_classes


def test_classes_get_what_follows_most_of_their_talks(spark):
    given = spark.createDataFrame([("c", "a"), ("c", "b"), ("d", "z")], "classroom_id string, talk_id string")
    recs = spark.createDataFrame(
        [("a", "b", "B", 9.0), ("a", "x", "X", 1.0), ("b", "x", "X", 1.0), ("b", "y", None, 5.0), ("b", "w", "W", 5.0)],
        "source_id string, id string, title string, rating double")
    got = [tuple(r) for r in recommend_for_classes(given, recs, 2).orderBy("rank").collect()]
    assert got == [("c", 1, "x", "X", 2, 1.0), ("c", 2, "w", "W", 1, 5.0)]
