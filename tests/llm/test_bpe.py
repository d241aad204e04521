"""Token ids against the tokenizer library, and exact decoding."""

from __future__ import annotations

import hashlib
import os
import random

import tiktoken

from lectio.llm.bpe import PATTERN, decode_tokens, encode_texts, read_ranks, token_round_trip


def test_ids_and_round_trip(spark):
    rnd = random.Random(8)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = ["the", " river", "'s", "'ll", "12", "é", "ß", "漢字", "🙂", "́", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　",
              "​", "_", "...", "ǅ", "٣", "²", "<|endoftext|>", "\r\n", "\x00", "a" * 700]
    texts = [None, "", *("".join(rnd.choices(pieces, k=rnd.randrange(1, 60))) for _ in range(300)), "long text " * 40_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    expect = {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.token_ids for r in encode_texts(docs, ranks, table_size=20).collect()} == expect
    decoded = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded) for r in decoded} == {i: (t or "").encode() for i, t in enumerate(texts)}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:4] for r in token_round_trip(docs).collect()}
    assert got == {i: (len(v), sha(",".join(map(str, v))), sha(texts[i] or "")) for i, v in expect.items()}
    assert token_round_trip(docs.limit(0)).collect() == []
