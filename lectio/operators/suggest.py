"""Suggesting subjects for talks the taxonomy leaves interdisciplinary.

A per-subject log-odds model learned from classified talks: a talk is a set of
word tokens from its title and description, and a token weighs
``log P(token | subject) - log P(token | other subjects)`` with add-alpha
smoothing, for every subject.  A talk's score for a subject is the subject's
prior log-odds plus the weights of its tokens.

Most tokens were never seen with most subjects.  Their weight splits into a part
of the subject and a part of the token, so it is summed from the number of
tokens and one value per token; only pairs seen together are stored and joined.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectio.functions.labels import FALLBACK_SUBJECT
from lectio.operators.common import join_spread

TOKEN_SPLIT = r"[^\p{L}\p{Nd}]+"


class SubjectModel(NamedTuple):
    """``subjects (subject, prior, unseen)``, ``tokens (token, known)`` and ``pairs (token, subject, seen)``.

    A token weighs ``unseen - known``, plus ``seen`` where the pair has a row.
    """

    subjects: DataFrame
    tokens: DataFrame
    pairs: DataFrame


def talk_tokens(texts: DataFrame) -> DataFrame:
    """Distinct lower-case word tokens per talk from ``(id, text)`` rows, one for each talk.

    Repeats are dropped inside a talk's list, so no task compares the tokens of many talks.
    """
    words = F.array_distinct(F.split(F.lower(F.col("text")), TOKEN_SPLIT))
    return texts.select("id", F.explode(words).alias("token")).filter(F.col("token") != "")


def train_subject_model(tokens: DataFrame, labels: DataFrame, alpha: float = 1.0) -> SubjectModel:
    """Learn from the ``tokens (id, token)`` of talks with ``labels (id, subject)``, one row per label."""
    labelled = labels.select("id").distinct()
    n_talks = labelled.select(F.count(F.lit(1))).scalar()
    a = F.lit(float(alpha))
    own, rest = F.col("n_s"), n_talks - F.col("n_s")
    subjects = labels.groupBy("subject").agg(F.count(F.lit(1)).alias("n_s")).select(
        "subject", (F.log(own + a) - F.log(rest + a)).alias("prior"),
        (F.log(a) - F.log(own + 2 * a) + F.log(rest + 2 * a)).alias("unseen"))
    toks = tokens.join(labelled, "id", "left_semi")
    df_t = toks.groupBy("token").agg(F.count(F.lit(1)).alias("df_t"))
    df_ts = toks.join(labels, "id").groupBy("token", "subject").agg(F.count(F.lit(1)).alias("df_ts"))
    both, total = F.col("df_ts"), F.col("df_t")
    pairs = df_ts.join(df_t, "token").select(
        "token", "subject", (F.log((both + a) / a) - F.log((total - both + a) / (total + a))).alias("seen"))
    return SubjectModel(subjects, df_t.select("token", F.log(total + a).alias("known")), pairs)


def score_talks(ids: DataFrame, tokens: DataFrame, model: SubjectModel, k: int = 3) -> DataFrame:
    """The ``k`` best subjects of every talk in ``ids (id)``: ``id, rank, subject, score``.

    Tokens of no labelled talk say nothing; a talk without others is ranked by the priors.
    """
    own = tokens.join(ids, "id", "left_semi")
    sums = join_spread(own, model.tokens, "token", by="id").groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("known").alias("_known"))
    seen = join_spread(own, model.pairs, "token", by="id").groupBy("id", "subject").agg(F.sum("seen").alias("_seen"))
    # School subjects are few: the list goes to every talk as one value.
    listed = model.subjects.agg(F.collect_list(F.struct("subject", "prior", "unseen"))).scalar()
    each = ids.join(sums, "id", "left").withColumn("_subjects", listed).select("id", "_n", "_known", F.inline("_subjects"))
    zero = F.lit(0.0)
    score = (F.col("prior") + F.coalesce(F.col("_n") * F.col("unseen") - F.col("_known"), zero) + F.coalesce("_seen", zero))
    scored = each.join(seen, ["id", "subject"], "left").select("id", "subject", F.round(score, 9).alias("score"))
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("subject"))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("id", F.col("rank").cast("int"), "subject", "score"))


def suggest_subjects(texts: DataFrame, subjects: DataFrame, k: int = 3, alpha: float = 1.0) -> DataFrame:
    """Suggestions for every talk whose only subject is the fallback.

    ``texts``: ``(id, text)``; ``subjects``: ``(id, subjects)`` as classified.
    """
    is_fallback = (F.size("subjects") == 1) & (F.get(F.col("subjects"), 0) == FALLBACK_SUBJECT)
    labels = subjects.filter(~is_fallback).select("id", F.explode("subjects").alias("subject"))
    tokens = talk_tokens(texts)
    return score_talks(subjects.filter(is_fallback).select("id"), tokens, train_subject_model(tokens, labels, alpha), k)
