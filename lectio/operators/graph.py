"""Connected components by contraction, in rounds that grow with the logarithm of the graph.

Every round orders the remaining nodes by a fresh pseudo-random hash.  Each node
joins the first node, by that order, among itself and its neighbours, and the
links are redrawn between the nodes that were joined.  A linked group always
loses at least one node, whatever its shape, and on average about half of them,
so long chains take as few rounds as dense groups and the loop ends only when no
link is left.  The rounds are then read backwards to give every node the node
its group shrank to.

Each round is written to the shared scratch folder and read back.  The plan
stays small, size estimates are those of real files, a lost executor repeats one
round, and joins on a node with very many links read both sides from a shuffle,
where adaptive execution can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectio.operators.common import stage_table


def _contract(edges: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """One round: (id, rep) for every node of ``edges (a, b)``, and the links between reps."""
    def ranked(c: str):
        return F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("id"))

    first = edges.groupBy("a").agg(F.min(ranked("b")).alias("m"))
    reps = stage_table(first.select(F.col("a").alias("id"), F.least(ranked("a"), F.col("m"))["id"].alias("rep")),
                       "component-reps")
    of_a = reps.select(F.col("id").alias("a"), F.col("rep").alias("ra"))
    of_b = reps.select(F.col("id").alias("b"), F.col("rep").alias("rb"))
    drawn = edges.join(of_a, "a").select("ra", "b").distinct().join(of_b, "b")
    links = drawn.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct()
    return reps, stage_table(links, "component-links")


def link_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node that a link of ``edges (src, dst)`` joins to another.

    ``component`` is the least id reachable.  Links have no direction; loops,
    repeated links and links with a null end change nothing.
    """
    e = edges.where("src <> dst")
    both = e.selectExpr("src as a", "dst as b").union(e.selectExpr("dst as a", "src as b")).distinct()
    links = stage_table(both, "component-links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        reps, links = _contract(links, len(rounds))
        rounds.append(reps)
    if not rounds:
        return links.selectExpr("a as id", "b as component")
    roots = rounds.pop()
    while rounds:
        later = roots.selectExpr("id as rep", "rep as root")
        roots = stage_table(rounds.pop().join(later, "rep", "left").select(
            "id", F.coalesce("root", "rep").alias("rep")), "component-roots")
    least = stage_table(roots.groupBy("rep").agg(F.min("id").alias("component")), "component-names")
    return roots.join(least, "rep").select("id", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node of ``nodes (id)`` with the least id of its component.

    ``edges (src, dst)`` are undirected; edges touching unknown nodes are ignored.
    Returns ``id, cluster_id``.
    """
    ids = nodes.select("id").distinct()
    known = edges.join(ids.select(F.col("id").alias("src")), "src", "left_semi").join(
        ids.select(F.col("id").alias("dst")), "dst", "left_semi")
    return ids.join(link_components(known), "id", "left").select(
        "id", F.coalesce("component", "id").alias("cluster_id"))


def with_component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``cluster_size``; both join sides are read from files, so one giant cluster can be split."""
    labels = stage_table(labels, "component-labels")
    sizes = stage_table(labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size")), "component-sizes")
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
