"""Small planning helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lectio.session import checkpoint_dir, scratch_path

# A side is broadcast only when it is proven to hold at most this many rows.
BROADCAST_ROW_LIMIT = 200_000
# Rows that one task compares by a nearly unique key.
ROWS_PER_TASK = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                       bounded_by: DataFrame | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count shows it is small.

    The rows counted are those of ``bounded_by`` when given: a table whose row
    count bounds ``df``'s (``df`` derived from it by projection, filter or
    aggregation), so the check is a cheap scan instead of running ``df``'s own
    plan.  Counting stops after ``max_rows + 1`` rows; a larger side keeps the
    planner's own join choice.
    """
    probe = df if bounded_by is None else bounded_by
    if probe.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, keep: list[str], exprs: dict[str, "F.Column"]) -> DataFrame:
    """Evaluate ``exprs`` once per row, behind a generator.

    Catalyst may push a later filter below an ordinary projection and inline
    the projected expressions into it, evaluating an expensive expression
    (JSON parsing, regular expressions) once per reference.  A filter on a
    generator's output cannot move below the generator, so expressions
    produced by ``inline`` of a one-element array are computed exactly once.
    """
    row = F.struct(*[e.alias(name) for name, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(row)))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder: later
    plans start from the written rows, and a lost executor does not replay the
    work before this point."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and read it back.

    Unlike a checkpoint, the rows come back with the size of their files, which
    the planner needs for sound joins after many steps.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(table: DataFrame, name: str = "position") -> DataFrame:
    """Number the rows of a table read from Parquet files, from 0, in the order in which they were written.

    Reading packs files into tasks by size, so the order of rows read says nothing.
    A column ``name`` that the table already has is replaced.
    """
    kept = [c for c in table.columns if c.lower() != name.lower()]
    rows = table.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # Names pad the number of the writing task to five digits only.
    writer = F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("long")
    before = Window.orderBy(writer, F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg(F.count("*").alias("held")).select(
        "_file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("_begin"))  # one row for each file
    return rows.join(F.broadcast(files), "_file").select(*kept, (F.col("_begin") + F.col("_row")).alias(name))


def join_spread(rows: DataFrame, details: DataFrame, key: str, by: str, how: str = "inner", parts: int = 8) -> DataFrame:
    """Join ``details``, unique by ``key``, to ``rows`` where a few keys may hold most rows.

    ``rows`` of one key are dealt over ``parts`` tasks by their ``by`` column and
    ``details`` is copied to each.  Both sides are then shuffled for this join
    alone, so adaptive execution can split what is still skewed.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    copies = details.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def talk_ids(talks: DataFrame, alias: str = "id") -> DataFrame:
    """The ids of a talk list.  Talk ids are the list's unique key, so this is a
    projection, not a ``distinct`` (which would add a shuffle)."""
    return talks.select(F.col("id").alias(alias))


def dedupe_by(df: DataFrame, key: str = "seq") -> DataFrame:
    """Keep one row per ``key``.

    A redelivered request repeats every column of its first delivery, so one
    row per ``key`` is one row per distinct row.  Nearly all rows differ, so they
    are dealt out first, and a task holds ``ROWS_PER_TASK`` rows however many there are.
    """
    assert key in df.columns
    return df.repartition(task_count(df), key).distinct()


def task_count(table: DataFrame) -> int:
    """Over how many tasks the rows of ``table`` are dealt to be compared by a nearly unique key."""
    return table.count() // ROWS_PER_TASK + 1
