"""From raw documents to training tokens, one written table after each stage.

Toxic documents go, one document of each near-copy group stays, passages that an
earlier document holds are cut, the rest is put in an order that mixes the
sources, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lectio.llm import bpe, mixing, repeats, simhash, toxicity
from lectio.operators.common import stage_table, with_position


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic, by a lexicon learnt from the labelled ones."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each near-copy group."""
    return simhash.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    return repeats.without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in training order."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to, and its ``position`` in training order."""
    return bpe.token_round_trip(with_position(docs), keep=("position",))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), name)
    return docs
