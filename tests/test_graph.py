"""Connected components against a union-find on made-up graphs."""

from __future__ import annotations

import random

from lectio.operators.graph import connected_components, link_components, with_component_sizes


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(1)
    nodes = [f"{i:03d}" for i in range(300)]
    # A long chain (slow to propagate), a hub, isolated nodes, self loops and an unknown node.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 120)]
    edges += [("150", nodes[i]) for i in range(151, 200)]
    edges += [(rnd.choice(nodes[200:280]), rnd.choice(nodes[200:280])) for _ in range(60)]
    edges += [("290", "290"), ("291", "zzz")]
    n_df = spark.createDataFrame([(n,) for n in nodes], "id string")
    e_df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in with_component_sizes(connected_components(n_df, e_df)).collect()}
    expect = _union_find(nodes, edges)
    sizes = {}
    for lab in expect.values():
        sizes[lab] = sizes.get(lab, 0) + 1
    assert got == {n: (lab, sizes[lab]) for n, lab in expect.items()}


def test_long_chain_in_shuffled_order_is_one_component(spark):
    order = list(range(1000))
    random.Random(3).shuffle(order)
    chain = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src long, dst long")
    got = link_components(chain).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}


def test_loops_and_null_ends_link_nothing(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (None, None)], "src long, dst long")
    assert link_components(edges).collect() == []
