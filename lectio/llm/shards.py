"""Shard placement by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table.
The shards take turns claiming their next free slot until the table is full, so
each gets an equal part, and adding or removing a shard moves few slots besides
its own.  The small table is broadcast; placing a row is one hash and one lookup.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537  # a prime, many times the number of shards


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """The index in ``shards`` that owns each slot.  ``slots`` must be prime."""
    order = sorted(set(shards))
    start = [xxhash.xxh64_intdigest(s, 1) % slots for s in order]
    step = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in order]
    table, free = [-1] * slots, slots
    while free:
        for i in range(min(len(order), free)):
            while table[start[i]] >= 0:
                start[i] = (start[i] + step[i]) % slots
            table[start[i]] = i
        free -= min(len(order), free)
    names = [shards.index(s) for s in order]
    return [names[i] for i in table]


def place(df: DataFrame, key: Column, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row of ``df``.

    Equal keys share a shard, null keys one of their own; columns already named
    ``slot`` or ``shard`` are replaced.  Raises ``ValueError`` without shards.
    """
    if not shards:
        raise ValueError("no shards to place rows in")
    table = df.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(fill_table(shards, slots))], "_slot int, shard string")
    keyed = df.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return keyed.join(F.broadcast(table), F.col("slot") == F.col("_slot")).drop("_slot")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 256) -> DataFrame:
    """The training shard of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id")
    return place(docs, F.col("doc_id"), [f"shard-{i:05d}" for i in range(shards)])
