"""Roots and proofs against trees built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from lectio.llm.manifest import fold, proven_rows, record_digest, verified_documents


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's neighbours to the left and right on its way up."""
    paths, level, own = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for path, at in zip(paths, own, strict=True):
            path.append(("".join(level[at - at % 3:at]), "".join(level[at + 1:at - at % 3 + 3])))
        level = [_sha("".join(level[i:i + 3])) for i in range(0, len(level), 3)]
        own = [at // 3 for at in own]
    return level[0], paths


def _expected(docs: list[tuple]) -> dict:
    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    rows = {s: sorted((d for d in docs if d[1] == s), key=lambda d: d[0]) for s in sources}
    trees = {s: _tree([_leaf(*d) for d in rows[s]]) for s in sources}
    root, above = _tree([trees[s][0] for s in sources])
    out = {}
    for s, high in zip(sources, above, strict=True):
        for doc, low in zip(rows[s], trees[s][1], strict=True):
            path = low + high
            even = zlib.crc32(str(doc[0]).encode()) % 2 == 0
            node = _leaf(*doc[:4], doc[4].replace("\n", "") if even and doc[4] else doc[4])
            for left, right in path:
                node = _sha(left + node + right)
            out[doc[0]] = (_leaf(*doc), trees[s][0], root, _sha("".join(a + b for a, b in path)), node, node == root)
    return out


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, "b": 1}, {None: 4, "é": 81, "z": 82, "Z": 300, "": 27},
                                   {f"host-{i}": 1 for i in range(100)} | {"hot": 7000}])
def test_every_proof(spark, scratch, sizes):
    docs = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(docs) * 7 % 10007 - 3000
            docs.append((i, source, "de" if i % 5 else None, i * i, None if i % 11 == 0 else f"é {i}\n" * (i % 4)))
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string")
    table.withColumn("row", F.lit("x")).repartition(7).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in verified_documents(spark, scratch).collect()}
    assert found == _expected(docs)


def test_repeated_rows_and_clashing_names(spark):
    rows = spark.createDataFrame([(None, None, 1, 2), (None, None, 1, 2), (3, "a", 5, 6)], "doc_id long, source string, at int, size int")
    leaves = rows.withColumn("leaf", record_digest(F.col("doc_id"), F.col("at")))
    found = proven_rows(leaves).withColumn("back", fold(F.col("leaf"), F.col("proof")))
    assert found.columns[:5] == leaves.columns
    assert sorted((r.at, r.size) for r in found.where("back = root").collect()) == [(1, 2), (1, 2), (5, 6)]
    assert proven_rows(leaves.limit(0)).collect() == []
