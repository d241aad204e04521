"""Recommendation queries: watch-next lists and measures of the related-talk graph.

The ranking reads flat resolved edges and per-talk features instead of
exploding the nested catalog back out; both give the same candidates, because
every embedded card is a resolved edge to a catalog talk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.operators import catalog as cat
from lectio.operators import recommend as rec
from lectio.operators.classrooms import given_talks
from lectio.operators.common import stage_table, talk_ids
from lectio.sources.tables import Tables


def rated_features(t: Tables, seed: int = 0) -> DataFrame:
    """Ranking features of every talk with its seeded rating."""
    attrs = cat.talk_attributes(t.talks, t.images, t.tags, t.taxonomy)
    return attrs.join(cat.seed_ratings(t.talks, seed), "id", "left")


def candidate_pairs(t: Tables) -> DataFrame:
    return rec.pairs_from_edges(cat.related_edges(t.related, t.talks), t.talks.select("id"))


def scored_pairs(t: Tables, features: DataFrame) -> DataFrame:
    return rec.score_pairs(candidate_pairs(t).drop("links"), features)


def watch_next(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 6) -> DataFrame:
    t = Tables(spark, tables_dir)
    features = rated_features(t, seed)
    return rec.top_k(scored_pairs(t, features), features, k)


def related_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    titles = t.talks.select("id", F.col("title").alias("candidate_title"))
    return candidate_pairs(t).join(titles, "id", "inner").select("source_id", "id", "links",
                                                                 "candidate_title")


def pair_overlap_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    feats = cat.talk_attributes(t.talks, t.images, t.tags, t.taxonomy).withColumn(
        "avg_rating", F.lit(None).cast("double"))
    return scored_pairs(t, feats).select("source_id", "id", F.col("subject_match").cast("int"),
                                         F.col("tag_match").cast("int"), "shared_subjects")


def rank_candidates(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    ranked = rec.rank_candidates(scored_pairs(t, rated_features(t, seed)))
    return ranked.select("source_id", "id", F.col("rank").cast("int"), F.col("subject_match").cast("int"),
                         "rating", F.col("tag_match").cast("int"))


def export_watch_next_json(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 6) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rec.export_recommendations(watch_next(spark, tables_dir, seed, k), t.talks.select("id"))


def watch_next_with_ratings(t: Tables, ratings: DataFrame, seed: int = 0, k: int = 6) -> DataFrame:
    """Watch-next lists where ``ratings`` (``id, avg_rating``) override the seeded means."""
    feats = rec.with_ratings(rated_features(t, seed), ratings)
    return rec.top_k(scored_pairs(t, feats), feats, k)


def watch_next_from_vote_log(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 6) -> DataFrame:
    from lectio.operators import votes as vt
    t = Tables(spark, tables_dir)
    summary = vt.rating_summary(t.votes).select(F.col("talk_id").alias("id"), "avg_rating")
    return watch_next_with_ratings(t, summary, seed, k)


def watch_next_after_ratings(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 6) -> DataFrame:
    from lectio.plans.ratings import final_fold_states
    t = Tables(spark, tables_dir)
    folded = final_fold_states(t, seed).select("id", "avg_rating")
    return watch_next_with_ratings(t, folded, seed, k)


def answer_watch_next(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 6) -> DataFrame:
    """Watch-next answers for the talks that classes ask for, from the catalog saved after the rating fold."""
    from lectio.plans.ratings import update_ratings
    catalog = stage_table(update_ratings(spark, tables_dir, seed), "rated-catalog")
    asked = Tables(spark, tables_dir).classroom_talk_requests.select(F.col("talk_id").alias("source_id"))
    return rec.answer_watch_next(catalog, asked, k)


def recommend_for_classes(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 6) -> DataFrame:
    """Talks to give each class next, from the watch-next lists of those it has."""
    recs = watch_next_after_ratings(spark, tables_dir, seed, 6)
    return rec.recommend_for_classes(given_talks(Tables(spark, tables_dir).classrooms), recs, k)


def recommendation_reach(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 6) -> DataFrame:
    recs = watch_next(spark, tables_dir, seed, k)
    return recs.groupBy("id").agg(
        F.count_distinct("source_id").alias("sources"),
        F.sum(F.when(F.col("rank") == 1, 1).otherwise(0)).cast("bigint").alias("first_places"),
        F.min("rank").cast("int").alias("best_rank"))


def recommendation_coverage(spark: SparkSession, tables_dir: str, seed: int = 0, k: int = 6) -> DataFrame:
    t = Tables(spark, tables_dir)
    per_source = watch_next(spark, tables_dir, seed, k).groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_talk = (talk_ids(t.talks, "source_id")
                .join(per_source, "source_id", "left")
                .select(F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("n")))
    counts = per_talk.groupBy("n").agg(F.count(F.lit(1)).alias("talks"))
    buckets = spark.range(0, k + 1).select(F.col("id").cast("int").alias("n"))
    return (buckets.join(counts, "n", "left")
            .select("n", F.coalesce(F.col("talks"), F.lit(0)).cast("bigint").alias("talks")))


def related_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    by_slug = t.related.groupBy("slug").agg(F.count(F.lit(1)).alias("in_links"),
                                            F.count_distinct("id").alias("sources"))
    return (t.talks.select("id", "slug").join(by_slug, "slug", "left")
            .select("id", F.coalesce(F.col("in_links"), F.lit(0)).alias("in_links"),
                    F.coalesce(F.col("sources"), F.lit(0)).alias("sources")))


def related_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Talks grouped into components of the undirected related-link graph."""
    from lectio.operators.graph import connected_components, with_component_sizes
    t = Tables(spark, tables_dir)
    edges = cat.related_edges(t.related, t.talks).select(F.col("source_id").alias("src"),
                                                         F.col("target_id").alias("dst"))
    return with_component_sizes(connected_components(t.talks.select("id"), edges))
