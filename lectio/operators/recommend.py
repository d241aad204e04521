"""Watch-next recommendations over the related-talk graph.

Candidates of a talk are the distinct talks its related links resolve to.
Each (source, candidate) pair is scored by shared subjects and shared tags and
ranked lexicographically: shared subjects, then the candidate's rating, then
shared tags, all descending, ties broken by candidate id.  The ranking is a
``row_number`` window partitioned by source; filtering on it lets Spark plan a
``WindowGroupLimit`` that keeps only the best k rows per source on each side
of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectio.functions import labels as L
from lectio.functions.labels import REASON_COMMUNITY, REASON_SHARED_PREFIX
from lectio.functions.text import is_blank
from lectio.operators.common import join_spread


def empty_strings():
    return F.array().cast("array<string>")


def talk_features(catalog: DataFrame) -> DataFrame:
    """The per-talk columns ranking needs, from a (rated) catalog."""
    rating = F.col("avg_rating") if "avg_rating" in catalog.columns else F.lit(None).cast("double")
    return catalog.select(F.col("_id").alias("id"), "title", "speakers", "main_image_url",
                          "subjects", "tags", rating.alias("avg_rating"))


def candidate_pairs(catalog: DataFrame) -> DataFrame:
    """Distinct ``(source_id, id, links)`` from the embedded related cards whose id is a catalog talk."""
    cards = catalog.select(F.col("_id").alias("source_id"),
                           F.explode("related_videos_data.id").alias("id"))
    counted = cards.groupBy("source_id", "id").agg(F.count(F.lit(1)).alias("links"))
    return counted.join(catalog.select(F.col("_id").alias("id")), "id", "left_semi")


def pairs_from_edges(edges: DataFrame, talk_ids: DataFrame) -> DataFrame:
    """Distinct ``(source_id, id, links)`` from flat resolved edges, sources restricted to talks."""
    counted = (edges.groupBy("source_id", F.col("target_id").alias("id"))
               .agg(F.count(F.lit(1)).alias("links")))
    return counted.join(talk_ids.select(F.col("id").alias("source_id")), "source_id", "left_semi")


def score_pairs(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Rate each pair and count what the two talks share.

    Pairs join candidates first (on the candidate id, of which a few are linked
    by very many talks) and sources second, so the result is already partitioned
    by ``source_id`` for the ranking window.  Columns that are only shown are
    attached to the ranked rows, see ``with_display``.
    """
    cand = features.select("id", "subjects", F.col("tags").alias("c_tags"), "avg_rating")
    src = features.select(F.col("id").alias("source_id"), F.col("subjects").alias("s_subjects"),
                          F.col("tags").alias("s_tags"))
    joined = join_spread(pairs, cand, "id", by="source_id").join(src, "source_id", "inner")
    s_subj = F.coalesce(F.col("s_subjects"), empty_strings())
    c_subj = F.coalesce(F.col("subjects"), empty_strings())
    shared = F.array_distinct(F.filter(s_subj, lambda x: F.array_contains(c_subj, x)))
    return joined.select(
        "source_id", "id",
        F.coalesce(F.col("avg_rating"), F.lit(0.0)).alias("rating"),
        F.size(F.array_intersect(s_subj, c_subj)).alias("subject_match"),
        F.size(F.array_intersect(F.coalesce(F.col("s_tags"), empty_strings()),
                                 F.coalesce(F.col("c_tags"), empty_strings()))).alias("tag_match"),
        shared.alias("shared_subjects"),
    )


def rank_window():
    """Lexicographic order within a source: shared subjects, rating, shared tags, then id."""
    return Window.partitionBy("source_id").orderBy(
        F.col("subject_match").desc(), F.col("rating").desc(), F.col("tag_match").desc(), F.col("id").asc())


def rank_candidates(scored: DataFrame) -> DataFrame:
    """Every candidate with its 1-based rank within its source."""
    return scored.withColumn("rank", F.row_number().over(rank_window()))


def reason(shared_subjects) -> F.Column:
    first = F.get(shared_subjects, 0)
    return F.when(F.size(shared_subjects) > 0, F.concat(F.lit(REASON_SHARED_PREFIX), first)).otherwise(
        F.lit(REASON_COMMUNITY))


def with_display(ranked: DataFrame, features: DataFrame) -> DataFrame:
    """Ranked rows in the recommendation row shape, with the candidates' titles, speakers, images and subjects."""
    shown = features.select("id", "title", F.col("speakers").alias("speaker"),
                            F.col("main_image_url").alias("image"), "subjects")
    return join_spread(ranked, shown, "id", by="source_id").select(
        "source_id", F.col("rank").cast("int").alias("rank"), "id", "title", "speaker", "image",
        "subjects", "rating",
        F.struct(F.col("subject_match").cast("int").alias("subject_match"),
                 F.col("tag_match").cast("int").alias("tag_match")).alias("scores"),
        "reason",
    )


def top_k(scored: DataFrame, features: DataFrame, k: int = 6) -> DataFrame:
    """The best ``k`` candidates per source in the recommendation row shape."""
    ranked = rank_candidates(scored).filter(F.col("rank") <= k)
    return with_display(ranked.withColumn("reason", reason(F.col("shared_subjects"))).drop("shared_subjects"), features)


def watch_next(catalog: DataFrame, k: int = 6, ids: DataFrame | None = None) -> DataFrame:
    """Recommendations for every talk of a (rated) catalog snapshot, or for the talks in ``ids (source_id)``."""
    features = talk_features(catalog)
    pairs = candidate_pairs(catalog).drop("links")
    if ids is not None:
        pairs = pairs.join(ids, "source_id", "left_semi")
    return top_k(score_pairs(pairs, features), features, k)


def answer_watch_next(catalog: DataFrame, ids: DataFrame | None = None, k: int = 6) -> DataFrame:
    """Recommendations with a status for each requested talk of ``ids (source_id)``, or for every talk.

    Null and empty ids are ``missing``, ids that no talk has are ``not_found``;
    both, and talks without recommendations, give one row with nothing else.
    """
    known = catalog.select(F.col("_id").alias("source_id"), F.lit(True).alias("_known"))
    asked = (known.select("source_id") if ids is None else ids.select("source_id")).distinct()
    status = (F.when(is_blank(F.col("source_id")), "missing")
              .when(F.col("_known").isNull(), L.NOT_FOUND).otherwise(L.OK))
    answered = asked.join(known, "source_id", "left").select("source_id", status.alias("status"))
    return answered.join(watch_next(catalog, k, ids), "source_id", "left")


def recommend_for_classes(given: DataFrame, recs: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` talks that follow most of the talks a class was given and that it has not been given.

    ``given``: distinct ``(classroom_id, talk_id)``; ``recs``: watch-next lists.
    """
    follow = recs.select(F.col("source_id").alias("talk_id"), F.col("id").alias("next_id"), "title", "rating")
    fresh = (given.join(follow, "talk_id").groupBy("classroom_id", F.col("next_id").alias("talk_id"))
             .agg(F.count(F.lit(1)).alias("support"), F.any_value("title").alias("title"), F.any_value("rating").alias("rating"))
             .join(given, ["classroom_id", "talk_id"], "left_anti"))
    best = Window.partitionBy("classroom_id").orderBy(F.desc("support"), F.desc("rating"), "talk_id")
    return (fresh.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("classroom_id", F.col("rank").cast("int"), "talk_id", "title", "support", "rating"))


def with_ratings(features: DataFrame, ratings: DataFrame) -> DataFrame:
    """Replace ``avg_rating`` by ``ratings.avg_rating`` where ``ratings`` has the talk."""
    r = ratings.select(F.col("id").alias("_rid"), F.col("avg_rating").alias("_new"))
    return (features.join(r, features["id"] == r["_rid"], "left")
            .withColumn("avg_rating", F.coalesce(F.col("_new"), F.col("avg_rating")))
            .drop("_rid", "_new"))


def export_recommendations(recs: DataFrame, sources: DataFrame) -> DataFrame:
    """One JSON array per source talk, in rank order; ``[]`` when it has none."""
    item = F.struct("id", "title", "speaker", "image", "subjects", "rating", "scores", "reason")
    lists = recs.groupBy("source_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", item.alias("item")))).alias("ranked"))
    body = F.to_json(F.transform("ranked", lambda r: r["item"]), {"ignoreNullFields": "false"})
    out = sources.select(F.col("id").alias("source_id")).join(
        lists.select("source_id", body.alias("body")), "source_id", "left")
    return out.select("source_id", F.coalesce(F.col("body"), F.lit("[]")).alias("body"))


def recommendation_documents(bodies: DataFrame) -> DataFrame:
    """One JSON document per talk from ``bodies (source_id, body)``: its id and its list."""
    key = F.to_json(F.struct("source_id"), {"ignoreNullFields": "false"})
    return bodies.select("source_id", F.concat(F.regexp_replace(key, r"\}$", ""), F.lit(',"watch_next":'), "body", F.lit("}")).alias("doc"))
