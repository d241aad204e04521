"""Building the nested talk catalog from the raw exports.

The catalog holds one document per talk keyed by ``_id``: the talk's own
columns, cleaned details, its main image, its sorted tag list, its school
subjects and the cards of its related talks.  Every per-talk aggregate is
computed before it is joined, so tags and related links never multiply each
other, and all joins are equi-joins on the talk id, which lets Spark reuse one
hash partitioning across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectio.functions.labels import FALLBACK_SUBJECT
from lectio.functions.text import clean_description
from lectio.operators.common import broadcast_if_small, talk_ids

TALK_COLUMNS = ("id", "slug", "speakers", "title", "url")
CARD_FIELDS = ("id", "title", "slug", "url", "speaker", "image_url")


# --- details and images ---------------------------------------------------------

def clean_details(details: DataFrame) -> DataFrame:
    """Details with the description whitespace normalised; other columns as given."""
    return details.select("id", clean_description(F.col("description")).alias("description"),
                          "duration", "publishedAt")


def reduce_details(details: DataFrame) -> DataFrame:
    """One row per id: the least non-null value of each cleaned detail column."""
    return (clean_details(details).groupBy("id")
            .agg(F.min("description").alias("description"),
                 F.min("duration").alias("duration"),
                 F.min("publishedAt").alias("publishedAt")))


def reduce_images(images: DataFrame) -> DataFrame:
    """One row per id: the least non-null image url as ``main_image_url``."""
    return images.groupBy("id").agg(F.min("url").alias("main_image_url"))


def attach_details_plain(talks: DataFrame, details: DataFrame) -> DataFrame:
    """Plain left join: a talk with several details rows gives several rows."""
    return talks.select(*TALK_COLUMNS).join(clean_details(details), "id", "left")


def attach_images_plain(talks: DataFrame, images: DataFrame) -> DataFrame:
    """Plain left join with the image url as ``main_image_url``."""
    return (talks.select(*TALK_COLUMNS)
            .join(images.select("id", F.col("url").alias("main_image_url")), "id", "left"))


def shape_catalog(talks: DataFrame, details: DataFrame, images: DataFrame) -> DataFrame:
    """The flat catalog core: one row per talk, ``_id`` unique."""
    return (talks.select(*TALK_COLUMNS)
            .join(reduce_details(details), "id", "left")
            .join(reduce_images(images), "id", "left")
            .withColumnRenamed("id", "_id"))


# --- tags and subjects ------------------------------------------------------------

def collect_tags(tags: DataFrame) -> DataFrame:
    """Tag list per talk id: non-null tags, repeats kept, sorted by code point."""
    return tags.groupBy("id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))


def taxonomy_by_tag(taxonomy: DataFrame) -> DataFrame:
    """One row per taxonomy tag with the sorted ``(subject_ord, subject)`` pairs listing it."""
    pairs = taxonomy.select("tag", F.struct("subject_ord", "subject").alias("s")).distinct()
    return pairs.groupBy("tag").agg(F.array_sort(F.collect_list("s")).alias("subject_pairs"))


def with_fallback_subject(subjects: Column) -> Column:
    """An empty or null subject list becomes the fallback subject alone."""
    return F.when(F.size(F.coalesce(subjects, F.array())) > 0, subjects).otherwise(
        F.array(F.lit(FALLBACK_SUBJECT)))


def tag_profile(tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per tagged id, in one aggregation: the sorted tag list, the matched
    subjects in taxonomy order (without fallback) and the number of distinct
    mapped tag values.  The taxonomy is small and broadcast after a size check,
    so tags are never shuffled by tag value (tag popularity is skewed)."""
    lookup = broadcast_if_small(taxonomy_by_tag(taxonomy), bounded_by=taxonomy)
    tagged = tags.join(lookup, "tag", "left")
    return (tagged.groupBy("id").agg(
        F.array_sort(F.collect_list("tag")).alias("tags"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("subject_pairs")))).alias("pairs"),
        F.count_distinct(F.when(F.col("subject_pairs").isNotNull(), F.col("tag"))).alias("matched_tags"),
    ).select("id", "tags",
             F.array_distinct(F.transform("pairs", lambda p: p["subject"])).alias("matched_subjects"),
             "matched_tags"))


def classify_subjects(talks: DataFrame, tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Subjects per talk in taxonomy order, with the fallback subject when none match."""
    profile = tag_profile(tags, taxonomy)
    return (talk_ids(talks).join(profile, "id", "left")
            .select("id", with_fallback_subject(F.col("matched_subjects")).alias("subjects"),
                    F.coalesce(F.col("matched_tags"), F.lit(0)).alias("matched_tags")))


def unmapped_tags(tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each tag value equal to no taxonomy tag (null is one value), with its
    row count and number of distinct ids.  Partial aggregation runs before the
    shuffle on the tag, so popular tags do not pile up in one task."""
    known = broadcast_if_small(taxonomy.select("tag").distinct(), bounded_by=taxonomy)
    return (tags.join(known, "tag", "left_anti")
            .groupBy("tag").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("talks")))


def count_unmapped_tags(tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row: the number of distinct unmapped tag values (the build's audit figure)."""
    return unmapped_tags(tags, taxonomy).agg(F.count(F.lit(1)).alias("unmapped"))


def propose_tag_subjects(talks: DataFrame, tags: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """School subjects for each tag outside the taxonomy, by the share of a subject's talks that carry the tag.

    A tag that only talks without a mapped tag carry gives one row without a subject.
    """
    subjects = classify_subjects(talks, tags, taxonomy).select("id", "subjects", (F.col("matched_tags") == 0).alias("fallback"))
    known = broadcast_if_small(taxonomy.select("tag").distinct(), bounded_by=taxonomy)
    carried = tags.filter(F.col("tag").isNotNull()).join(known, "tag", "left_anti").distinct().join(subjects, "id")
    per_tag = carried.groupBy("tag").agg(F.count_if("fallback").alias("fallback_talks"))
    mapped = subjects.filter(~F.col("fallback")).select(F.explode("subjects").alias("subject"))
    totals = mapped.groupBy("subject").agg(F.count(F.lit(1)).alias("_all")).join(
        taxonomy.groupBy("subject").agg(F.min("subject_ord").alias("_ord")), "subject")
    shared = (carried.filter(~F.col("fallback")).select("tag", F.explode("subjects").alias("subject"))
              .groupBy("tag", "subject").agg(F.count(F.lit(1)).alias("talks"))
              .join(broadcast_if_small(totals, bounded_by=taxonomy), "subject")
              .withColumn("share", F.col("talks") / F.col("_all")))
    best = Window.partitionBy("tag").orderBy(F.desc("share"), "_ord")
    ranked = shared.withColumn("rank", F.row_number().over(best).cast("int"))
    return per_tag.join(ranked, "tag", "left").select("tag", "rank", "subject", "talks", "share", "fallback_talks")


# --- related talks ------------------------------------------------------------------

def talk_card(id_col="id", title="title", slug="slug", url="url", speaker="speakers",
              image_url="image_url") -> Column:
    """The related-talk card struct ``(id, title, slug, url, speaker, image_url)``."""
    return F.struct(F.col(id_col).alias("id"), F.col(title).alias("title"), F.col(slug).alias("slug"),
                    F.col(url).alias("url"), F.col(speaker).alias("speaker"),
                    F.col(image_url).alias("image_url"))


def related_cards(talks: DataFrame, images: DataFrame) -> DataFrame:
    """Plain-join card lookup: one card per (talk, image row), keyed by ``ref_slug``."""
    joined = talks.select(*TALK_COLUMNS).join(
        images.select("id", F.col("url").alias("image_url")), "id", "left")
    return joined.select(F.col("slug").alias("ref_slug"), talk_card().alias("card"))


def target_cards(talks: DataFrame, images: DataFrame) -> DataFrame:
    """One card per talk, with the talk's least image url, keyed by its slug."""
    with_image = talks.select(*TALK_COLUMNS).join(
        reduce_images(images).withColumnRenamed("main_image_url", "image_url"), "id", "left")
    return with_image.select(F.col("slug").alias("ref_slug"), F.col("id").alias("target_id"),
                             talk_card().alias("card"))


def resolve_related(related: DataFrame, talks: DataFrame, images: DataFrame) -> DataFrame:
    """Every related link paired with every talk whose slug equals its target slug.

    Repeated links repeat; unknown and null slugs vanish.  The join key is the
    slug, and link targets are skewed, so adaptive skew-join splitting applies.
    """
    cards = target_cards(talks, images)
    joined = related.join(cards, related["slug"] == cards["ref_slug"], "inner")
    return joined.select(F.col("id").alias("source_id"), related["slug"].alias("slug"),
                         F.col("target_id"), F.col("card.title").alias("title"),
                         F.col("card.url").alias("url"), F.col("card.speaker").alias("speaker"),
                         F.col("card.image_url").alias("image_url"))


def collect_related(resolved: DataFrame) -> DataFrame:
    """Card list per source id, repeats kept, sorted by the card fields (nulls first)."""
    card = talk_card(id_col="target_id", speaker="speaker")
    return (resolved.groupBy(F.col("source_id").alias("id"))
            .agg(F.array_sort(F.collect_list(card)).alias("cards"))
            .withColumn("card_count", F.size("cards")))


def related_edges(related: DataFrame, talks: DataFrame) -> DataFrame:
    """Resolved links as ``(source_id, target_id)`` pairs, repeats kept."""
    targets = talks.select(F.col("slug").alias("ref_slug"), F.col("id").alias("target_id"))
    return (related.join(targets, related["slug"] == targets["ref_slug"], "inner")
            .select(F.col("id").alias("source_id"), "target_id"))


# --- the catalog ------------------------------------------------------------------

def talk_attributes(talks: DataFrame, images: DataFrame, tags: DataFrame,
                    taxonomy: DataFrame) -> DataFrame:
    """The per-talk columns that ranking and search read, without details or cards:
    ``id, title, speakers, main_image_url, tags, subjects``."""
    profile = tag_profile(tags, taxonomy)
    return (talks.select("id", "title", "speakers")
            .join(reduce_images(images), "id", "left")
            .join(profile, "id", "left")
            .select("id", "title", "speakers", "main_image_url", "tags",
                    with_fallback_subject(F.col("matched_subjects")).alias("subjects")))


def catalog_core(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame,
                 taxonomy: DataFrame) -> DataFrame:
    """The catalog without related cards: flat columns plus ``tags`` and ``subjects``."""
    profile = tag_profile(tags, taxonomy)
    return (shape_catalog(talks, details, images)
            .join(profile.withColumnRenamed("id", "_id"), "_id", "left")
            .select("_id", "slug", "speakers", "title", "url", "description", "duration",
                    "publishedAt", "main_image_url", "tags",
                    with_fallback_subject(F.col("matched_subjects")).alias("subjects")))


def build_catalog(talks: DataFrame, details: DataFrame, images: DataFrame, tags: DataFrame,
                  related: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The nested catalog, one document per talk keyed by ``_id``.

    Details and images are first reduced to one row per id (least non-null
    value), so ``_id`` is a key even when an export repeats an id.
    """
    talk_rows = talks.select(*TALK_COLUMNS)
    profile = tag_profile(tags, taxonomy)
    cards = collect_related(resolve_related(related, talks, images))
    doc = (talk_rows
           .join(reduce_details(details), "id", "left")
           .join(reduce_images(images), "id", "left")
           .join(profile, "id", "left")
           .join(cards.select("id", "cards"), "id", "left"))
    return doc.select(
        F.col("id").alias("_id"), "slug", "speakers", "title", "url", "description", "duration",
        "publishedAt", "main_image_url", "tags",
        with_fallback_subject(F.col("matched_subjects")).alias("subjects"),
        F.col("cards").alias("related_videos_data"),
    )


def seed_ratings(talks: DataFrame, seed: int = 0) -> DataFrame:
    """Reproducible starting ratings: a mean in [1, 10] and a vote count in [0, 50]."""
    from lectio.functions.hashing import uniform_from_key
    from lectio.functions.rounding import round_shortest_half_up

    ids = talk_ids(talks)
    u = uniform_from_key(seed, "avg_rating", F.col("id"))
    v = uniform_from_key(seed, "num_votes", F.col("id"))
    return ids.select("id", round_shortest_half_up(u * 9 + 1).alias("avg_rating"),
                      F.floor(v * 51).cast("bigint").alias("num_votes"))


def add_ratings(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Place ``avg_rating`` and ``num_votes`` before ``related_videos_data``."""
    cols = [c for c in catalog.columns if c != "related_videos_data"]
    r = ratings.select(F.col("id").alias("_rid"), "avg_rating", "num_votes")
    return (catalog.join(r, catalog["_id"] == r["_rid"], "left")
            .select(*cols, "avg_rating", "num_votes", "related_videos_data"))


def refresh_catalog(stored: DataFrame, fresh: DataFrame, seeds: DataFrame) -> DataFrame:
    """The catalog ``fresh``, with the ratings earned in ``stored`` and how each talk changed.

    ``stored`` is a rated catalog; talks that it lacks start from ``seeds``.  ``change``
    is ``added``, ``changed``, ``unchanged`` or ``removed``; a removed talk keeps its
    ``_id`` alone.  Both catalogs are keyed by ``_id``, so one join compares them.
    """
    document = F.struct(*fresh.columns)
    old = stored.select(F.col("_id").alias("_old_id"), document.alias("_old"),
                        F.col("avg_rating").alias("_avg"), F.col("num_votes").alias("_votes"))
    new = add_ratings(fresh, seeds)
    both = new.join(old, new["_id"] == old["_old_id"], "full")
    is_stored, is_fresh = F.col("_old_id").isNotNull(), F.col("_id").isNotNull()
    change = (F.when(~is_stored, "added").when(~is_fresh, "removed")
              .when(document.eqNullSafe(F.col("_old")), "unchanged").otherwise("changed"))
    earned = {"avg_rating": "_avg", "num_votes": "_votes"}
    columns = {c: F.when(is_stored & is_fresh, F.col(earned[c])).otherwise(F.col(c)) if c in earned else F.col(c)
               for c in new.columns}
    columns["_id"] = F.coalesce("_id", "_old_id")
    return both.select(*(e.alias(c) for c, e in columns.items()), change.alias("change"))


def build_rated_catalog(talks, details, images, tags, related, taxonomy, seed: int = 0) -> DataFrame:
    """The catalog with seeded starting ratings."""
    return add_ratings(build_catalog(talks, details, images, tags, related, taxonomy),
                       seed_ratings(talks, seed))
