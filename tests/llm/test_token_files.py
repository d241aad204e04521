"""Token files against the tokenizer library, and how they are laid out."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lectio.llm.token_files import read_token_files, with_checksums, write_token_files, written_documents

PIECES = ["the", " river", "'s", "'ll", "12", "é", "ß", "漢字", "🙂", "́", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "　", "​", "_",
          "...", "ǅ", "٣", "²", "<|endoftext|>", "\r\n", "\x00", "a" * 700]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def _rows(texts: dict, library) -> list[tuple]:
    rows, start = [], 0
    for i, text in sorted(texts.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return rows


def test_files_hold_what_the_library_gives(spark, scratch, library):
    rnd = random.Random(8)
    texts = [None, "", " ", "  ", " a", "a ", "\n", *("".join(rnd.choices(PIECES, k=rnd.randrange(1, 60))) for _ in range(400)), "long text " * 40_000]
    rnd.shuffle(texts)
    docs = dict(zip(rnd.sample(range(-1000, 1000), len(texts)), texts, strict=True))
    table = spark.createDataFrame([(i, t, 1) for i, t in docs.items()], "doc_id long, text string, part int").repartition(5)
    table.write.parquet(f"{scratch}/documents.parquet")
    assert [tuple(r) for r in written_documents(spark, scratch).orderBy("doc_id").collect()] == _rows(docs, library)


def test_layout_allows_partial_reads(spark, scratch, library):
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('river ', id, ' bends') as text").repartition(4)
    write_token_files(docs, f"{scratch}/tokens", library.to_str(), row_group_bytes=20_000, page_rows=100)
    files = [pq.ParquetFile(f).metadata for f in sorted(Path(scratch, "tokens").glob("*.parquet"))]
    assert sum(f.num_row_groups for f in files) > len(files)
    group = files[0].row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" in columns["token_ids.list.element"].encodings
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    # Files follow each other in the order of ids.
    spans = [(g.column(1).statistics.min, g.column(1).statistics.max) for f in files for g in map(f.row_group, range(f.num_row_groups))]
    assert spans == sorted(spans) and all(a[1] < b[0] for a, b in zip(spans, spans[1:]))
    tokens = read_token_files(spark, f"{scratch}/tokens")
    plan = tokens.where("doc_id = 4321").select("doc_id", "start")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,4321)" in plan and "token_ids" not in plan
    assert library.decode(tokens.where("doc_id = 4321").first().token_ids[:-1]) == "river 4321 bends"


def test_null_repeated_and_missing_ids(spark, scratch, library):
    docs = spark.createDataFrame([(None, "x"), (5, "b"), (5, "a"), (5, "b")], "doc_id long, text string")
    write_token_files(docs, f"{scratch}/odd", library.to_str())
    found = with_checksums(read_token_files(spark, f"{scratch}/odd")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in found] == [(None, 0, 2), (5, 2, 2), (5, 4, 2), (5, 6, 2)]
    write_token_files(docs.limit(0), f"{scratch}/none", library.to_str())
    assert read_token_files(spark, f"{scratch}/none").collect() == []
