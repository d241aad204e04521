"""Catalog queries: building the nested catalog, its parts, audits and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.functions.labels import FALLBACK_SUBJECT, UNKNOWN_TALK_TITLE
from lectio.operators import catalog as cat
from lectio.operators.common import broadcast_if_small, talk_ids
from lectio.sources.documents import json_documents
from lectio.sources.tables import Tables

def empty_strings():
    return F.array().cast("array<string>")


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.build_catalog(t.talks, t.details, t.images, t.tags, t.related, t.taxonomy)


def build_rated_catalog(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.build_rated_catalog(t.talks, t.details, t.images, t.tags, t.related, t.taxonomy, seed)


def seed_ratings(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    return cat.seed_ratings(Tables(spark, tables_dir).talks, seed)


def clean_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.clean_details(Tables(spark, tables_dir).details)


def talk_tag_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lists = cat.collect_tags(t.tags)
    return (talk_ids(t.talks).join(lists, "id", "left")
            .select("id", "tags", F.coalesce(F.size("tags"), F.lit(0)).alias("tag_count")))


def classify_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.classify_subjects(t.talks, t.tags, t.taxonomy)


def unmapped_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.unmapped_tags(t.tags, t.taxonomy)


def count_unmapped_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.count_unmapped_tags(t.tags, t.taxonomy)


def resolve_related(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.resolve_related(t.related, t.talks, t.images)


def related_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.collect_related(cat.resolve_related(t.related, t.talks, t.images))


def related_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.related_cards(t.talks, t.images)


def shape_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.shape_catalog(t.talks, t.details, t.images)


def attach_details_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.attach_details_plain(t.talks, t.details)


def attach_images_plain(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.attach_images_plain(t.talks, t.images)


def export_catalog_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_documents(build_catalog(spark, tables_dir), key="_id", doc="doc")


def _core(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.catalog_core(t.talks, t.details, t.images, t.tags, t.taxonomy)


def _stack(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into ``(check, value)`` rows."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS (check, value)")


def catalog_input_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts of the raw catalog inputs, one row per check."""
    t = Tables(spark, tables_dir)
    ids = talk_ids(t.talks)
    detail_n = t.details.groupBy("id").agg(F.count(F.lit(1)).alias("details_n"))
    image_n = t.images.groupBy("id").agg(F.count(F.lit(1)).alias("images_n"))
    profile = cat.tag_profile(t.tags, t.taxonomy)
    per_talk = (ids.join(detail_n, "id", "left").join(image_n, "id", "left")
                .join(profile, "id", "left"))
    talk_checks = per_talk.agg(
        F.count(F.lit(1)).alias("talks"),
        F.sum(F.when(F.col("details_n").isNull(), 1).otherwise(0)).alias("talks_without_details"),
        F.sum(F.when(F.col("details_n") > 1, 1).otherwise(0)).alias("talks_with_repeated_details"),
        F.sum(F.when(F.col("images_n").isNull(), 1).otherwise(0)).alias("talks_without_image"),
        F.sum(F.when(F.col("images_n") > 1, 1).otherwise(0)).alias("talks_with_repeated_images"),
        F.sum(F.when(F.coalesce(F.size("tags"), F.lit(0)) == 0, 1).otherwise(0)).alias("untagged_talks"),
        F.sum(F.when(F.coalesce(F.size("matched_subjects"), F.lit(0)) == 0, 1).otherwise(0))
        .alias("interdisciplinary_talks"),
    )
    orphans = (t.details.select("id").distinct().join(ids, "id", "left_anti")
               .agg(F.count(F.lit(1)).alias("orphan_detail_ids")))
    slugs = t.talks.select(F.col("slug").alias("ref_slug")).distinct().withColumn("known", F.lit(True))
    sources = t.talks.select(F.col("id").alias("src_id"), F.col("slug").alias("src_slug"))
    rel = (t.related.join(slugs, t.related["slug"] == slugs["ref_slug"], "left")
           .join(sources, t.related["id"] == sources["src_id"], "left"))
    rel_checks = rel.agg(
        F.count(F.lit(1)).alias("related_rows"),
        F.sum(F.when(F.col("known").isNull(), 1).otherwise(0)).alias("unresolved_related_rows"),
        F.sum(F.when(F.col("slug") == F.col("src_slug"), 1).otherwise(0)).alias("self_links"),
    )
    rel_repeats = t.related.groupBy("id", "slug").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(F.col("n") - 1).alias("repeated_related_rows"))
    tag_repeats = t.tags.groupBy("id", "tag").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(F.col("n") - 1).alias("repeated_tag_rows"))
    parts = [
        _stack(talk_checks, ["talks", "talks_without_details", "talks_with_repeated_details",
                             "talks_without_image", "talks_with_repeated_images", "untagged_talks",
                             "interdisciplinary_talks"]),
        _stack(orphans, ["orphan_detail_ids"]),
        _stack(rel_checks, ["related_rows", "unresolved_related_rows", "self_links"]),
        _stack(rel_repeats, ["repeated_related_rows"]),
        _stack(tag_repeats, ["repeated_tag_rows"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))


def duplicate_input_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail and image ids with several rows, and slugs held by several talks."""
    t = Tables(spark, tables_dir)

    def repeated(df: DataFrame, key: str, source: str) -> DataFrame:
        row = F.struct(*[F.col(c) for c in df.columns])
        return (df.groupBy(F.col(key).alias("key"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"))
                .filter(F.col("rows") > 1)
                .select(F.lit(source).alias("source"), "key", "rows", "distinct_rows"))

    return (repeated(t.details, "id", "details")
            .unionByName(repeated(t.images, "id", "images"))
            .unionByName(repeated(t.talks, "slug", "slug")))


def unresolved_related_slugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    known = t.talks.select("slug").distinct()
    return (t.related.filter(F.col("slug").isNotNull()).join(known, "slug", "left_anti")
            .groupBy("slug").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("id").alias("sources")))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lookup = broadcast_if_small(cat.taxonomy_by_tag(t.taxonomy), bounded_by=t.taxonomy)
    counts = (t.tags.filter(F.col("tag").isNotNull()).groupBy("tag")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("talks")))
    return counts.join(lookup, "tag", "left").select(
        "tag", "rows", "talks", F.col("subject_pairs").isNotNull().alias("mapped"),
        F.coalesce(F.array_distinct(F.transform("subject_pairs", lambda p: p["subject"])), empty_strings())
        .alias("subjects"))


def subject_talks(spark: SparkSession, tables_dir: str) -> DataFrame:
    core = _core(spark, tables_dir)
    return core.select(F.explode("subjects").alias("subject"), "_id", "title", "description", "duration")


def subject_talk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    core = cat.catalog_core(t.talks, t.details, t.images, t.tags, t.taxonomy)
    counts = core.select(F.explode("subjects").alias("subject")).groupBy("subject").agg(
        F.count(F.lit(1)).alias("talks"))
    names = (t.taxonomy.groupBy("subject").agg(F.min("subject_ord").alias("subject_ord"))
             .unionByName(t.taxonomy.sparkSession.createDataFrame(
                 [(FALLBACK_SUBJECT, None)], "subject string, subject_ord int")))
    return (names.join(counts, "subject", "left")
            .select("subject", "subject_ord", F.coalesce(F.col("talks"), F.lit(0)).cast("bigint")
                    .alias("talks")))


def subject_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Talk counts per unordered pair of subjects; a talk's subjects are already in
    taxonomy order, so pairs are formed within its (taxonomy-bounded) list."""
    core = _core(spark, tables_dir)
    subj = F.col("subjects")
    n = F.size(subj)
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.transform(F.slice(subj, i + 1, n),
                              lambda b: F.struct(F.get(subj, i - 1).alias("subject_a"), b.alias("subject_b")))))
    exploded = (core.filter(n > 1).select("_id", F.explode(pairs).alias("p"))
                .filter(F.col("p.subject_b").isNotNull()))
    return exploded.groupBy(F.col("p.subject_a").alias("subject_a"), F.col("p.subject_b").alias("subject_b")
                            ).agg(F.count(F.lit(1)).alias("talks"))


def talk_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    attrs = cat.talk_attributes(t.talks, t.images, t.tags, t.taxonomy)
    return attrs.select("id", F.coalesce("title", F.lit("")).alias("title"),
                        F.col("main_image_url").alias("image"),
                        F.coalesce("subjects", empty_strings()).alias("subjects"))


def talk_detail_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    core = _core(spark, tables_dir)
    return core.select(F.col("_id").alias("id"),
                       F.coalesce("title", F.lit(UNKNOWN_TALK_TITLE)).alias("title"),
                       F.coalesce("description", F.lit("")).alias("description"),
                       F.coalesce("duration", F.lit("")).alias("duration"),
                       F.coalesce("url", F.lit("")).alias("url"),
                       F.coalesce("subjects", empty_strings()).alias("subjects"))


def suggest_subjects(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Subjects suggested for interdisciplinary talks from titles and descriptions."""
    from lectio.operators.suggest import suggest_subjects as suggest
    core = _core(spark, tables_dir)
    texts = core.select(F.col("_id").alias("id"),
                        F.concat_ws(" ", F.col("title"), F.col("description")).alias("text"))
    return suggest(texts, core.select(F.col("_id").alias("id"), "subjects"), k)


def propose_tag_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects that curators could give to the tags the taxonomy lacks."""
    t = Tables(spark, tables_dir)
    return cat.propose_tag_subjects(t.talks, t.tags, t.taxonomy)
