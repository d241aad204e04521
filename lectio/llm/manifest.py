"""A Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are the leaves of one tree for each source, in id order, and the sources' roots
are the leaves of one more tree.  Every ``FANOUT`` neighbours hash to their parent.

Only every ``STEP``-th level is written.  To prove rows, each subtree between two
written levels is built again from its stored nodes, gives the siblings on every path
through it, and is dropped; the siblings above it are passed down once for each
subtree.  So proofs need no table of all nodes, and no row ever holds more than
``SPAN`` digests, whatever a source's size.

A digest is the lower-case hex SHA-256 of its children's digests as text, one after the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectio.operators.common import stage_table

FANOUT = 3
STEP = 4
SPAN = FANOUT ** STEP
PROOF = "array<struct<left: string, right: string>>"


def digest(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def record_digest(*values: Column) -> Column:
    """The leaf of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    parts = (F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-")) for v in values)
    return digest(F.concat(*parts))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: digest(F.concat(run["left"], node, run["right"])))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf's up to those below the root."""
    return digest(F.concat_ws("", F.transform(proof, lambda run: F.concat(run["left"], run["right"]))))


def numbered(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows (tree, key, leaf, row)`` with ``at``, each one's place in its tree from 0 on by ``key`` and ``leaf``,
    and ``size``, how many rows the tree has.

    Rows are sorted over all tasks and counted where they lie, so a tree may hold any share of them.
    """
    order = ["tree", "key", "leaf"]
    placed = stage_table(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "tree", "leaf", "row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("n")), f"{label}-leaves")
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy("tree", "part").agg(F.min("n").alias("first"), F.count("*").alias("held")).select(
        F.col("tree").alias("of"), F.col("part").alias("inside"), F.sum("held").over(whole).alias("size"),
        (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(runs, placed["tree"].eqNullSafe(runs["of"]) & (placed["part"] == runs["inside"])).select(
        "tree", "leaf", "row", (F.col("n") + F.col("shift")).alias("at"), "size")


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: digest(F.concat_ws("", F.slice(nodes, i * FANOUT + 1, FANOUT))))


def _levels(nodes: Column) -> Column:
    """All levels of a subtree, its stored ``nodes`` first.  One that is a whole tree ends at its root."""
    ends = F.col("size") <= SPAN
    up = lambda levels, _: F.when(ends & (F.size(F.element_at(levels, -1)) == 1), levels).otherwise(
        F.concat(levels, F.array(_parents(F.element_at(levels, -1)))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(STEP)), F.array(nodes), up)


def _top(subtrees: DataFrame) -> Column:
    return F.element_at(F.element_at(_levels(subtrees["nodes.leaf"]), -1), 1)


def _siblings(levels: Column, at: Column) -> Column:
    """The neighbours on the path from node ``at`` of the first level to the top."""
    def run(level: Column, height: Column) -> Column:
        own = F.floor(at / F.pow(F.lit(float(FANOUT)), height)).cast("int")
        place = own % FANOUT
        return F.struct(F.concat_ws("", F.slice(level, own - place + 1, place)).alias("left"),
                        F.concat_ws("", F.slice(level, own + 2, FANOUT - 1 - place)).alias("right"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), run)


def written_levels(leaves: DataFrame, label: str) -> list[DataFrame]:
    """Write every ``STEP``-th level of the trees over ``leaves (tree, leaf, row, at, size)``, from the leaves up,
    as one row ``(tree, size, up, nodes)`` for each subtree between it and the next."""
    nodes, levels, tallest = leaves, [], leaves.agg(F.max("size")).first()[0] or 0
    while True:
        node = F.struct((F.col("at") % SPAN).cast("int").alias("at"), "leaf", "row")
        subtrees = nodes.groupBy("tree", "size", F.floor(F.col("at") / SPAN).alias("up")).agg(
            F.array_sort(F.collect_list(node), lambda a, b: a["at"] - b["at"]).alias("nodes"))
        levels.append(stage_table(subtrees, f"{label}-level-{STEP * len(levels)}"))
        if tallest <= SPAN:
            return levels
        unfinished = levels[-1].where(F.col("size") > SPAN)
        # In two steps, as the first must not see the new size.
        nodes = unfinished.select("tree", "size", F.col("up").alias("at"), _top(unfinished).alias("leaf"), F.lit(None).cast("int").alias("row"))
        nodes = nodes.withColumn("size", F.ceil(F.col("size") / SPAN))
        tallest = -(-tallest // SPAN)


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, leaf``: the root of each tree."""
    ended = (level.where(F.col("size") <= SPAN) for level in levels)
    return reduce(DataFrame.union, (level.select("tree", _top(level).alias("leaf")) for level in ended))


def proven_leaves(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, at, leaf, row, subroot, root, proof`` for every leaf, where ``above`` has ``subroot, root, proof`` of each tree's root."""
    finished = above.select("tree", F.lit(0).cast("long").alias("at"), F.lit(True).alias("ends"), "subroot", "root", "proof")
    higher = finished
    for level in reversed(levels):
        higher = higher.withColumnsRenamed({"tree": "of", "proof": "higher"})
        joined = level.join(higher, level["tree"].eqNullSafe(higher["of"]) & (level["up"] == higher["at"]) & ((level["size"] <= SPAN) == higher["ends"]))
        rebuilt = joined.select("tree", "up", "nodes", "subroot", "root", "higher", _levels(F.col("nodes.leaf")).alias("levels"))
        paths = F.transform("nodes", lambda node: F.struct(node.alias("node"), _siblings(F.col("levels"), node["at"]).alias("path")))
        nodes = rebuilt.select("tree", "up", "subroot", "root", "higher", F.inline(paths)).select(
            "tree", (F.col("up") * SPAN + F.col("node.at")).alias("at"), "node.leaf", "node.row", "subroot", "root", F.concat("path", "higher").alias("proof"))
        higher = finished.union(nodes.select("tree", "at", F.lit(False), "subroot", "root", "proof"))
    return nodes


def proven_rows(leaves: DataFrame, source_col: str = "source", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``leaves``, which has a ``leaf`` digest for each row.

    ``subroot`` is the root of the row's source and ``root`` that of the whole dataset.
    ``fold(leaf, proof)`` gives the root if and only if the row is unchanged.  Rows
    without a source are a source of their own, the first one.  Rows that are equal in
    ``order`` are ordered by their digest.  Nulls come first.  An empty table has no
    rows and no root.
    """
    others = [c for c in leaves.columns if c != "leaf"]
    rows = leaves.select(F.col(source_col).alias("tree"), F.struct(*order).alias("key"), "leaf", F.struct(*others).alias("row"))
    levels = written_levels(numbered(rows, "manifest"), "manifest")
    sources = tree_roots(levels).select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "leaf", F.col("tree").alias("row"))
    tops = written_levels(numbered(sources, "manifest-sources"), "manifest-sources")
    root = tree_roots(tops).select("tree", F.col("leaf").alias("subroot"), F.col("leaf").alias("root"), F.array().cast(PROOF).alias("proof"))
    above = stage_table(proven_leaves(tops, root).select(F.col("row").alias("tree"), F.col("leaf").alias("subroot"), "root", "proof"), "manifest-roots")
    found = proven_leaves(levels, above)
    return found.select(*("leaf" if c == "leaf" else F.col("row")[c].alias(c) for c in leaves.columns), "subroot", "root", "proof")


def document_leaf(text: Column) -> Column:
    """The leaf of a document with this ``text``."""
    return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document, then check the proofs against a copy of the table in which every document
    whose id has an even CRC-32 lost its line breaks."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", document_leaf(F.col("text")).alias("leaf"), document_leaf(changed).alias("found"))
    return proven_rows(leaves).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), fold(F.col("found"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
