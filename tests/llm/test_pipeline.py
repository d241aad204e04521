"""The training order on its way through written tables."""

from __future__ import annotations

import base64

import corpus_pipeline
from lectio.llm.mixing import mix_sources


def test_tokens_keep_the_mixture_over_several_files(spark, scratch, monkeypatch):
    with open(f"{scratch}/byte_bpe_multi_50k.tiktoken", "wb") as ranks:
        ranks.writelines(b"%s %d\n" % (base64.b64encode(bytes([i])), i) for i in range(256))
    monkeypatch.setenv("TOKENIZER_DIR", scratch)
    # The table has a column of the result's name.
    docs = spark.createDataFrame([(i, f"{i} " * (1 + i * i % 97), f"s{i % 3}", "x") for i in range(200)],
                                 "doc_id long, text string, source string, position string")
    corpus_pipeline.mix(spark, docs, scratch).write.option("maxRecordsPerFile", 23).parquet(f"{scratch}/mixed")
    mixed = spark.read.parquet(f"{scratch}/mixed")
    assert len(mixed.inputFiles()) > 5
    tokens = corpus_pipeline.encode(spark, mixed, scratch).collect()
    assert sorted(r.position for r in tokens) == list(range(200))
    order = sorted(mix_sources(docs).collect(), key=lambda r: (r.slot, r.place, r.doc_id))
    assert [r.doc_id for r in sorted(tokens, key=lambda r: r.position)] == [r.doc_id for r in order]
