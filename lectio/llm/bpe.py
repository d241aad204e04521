"""Byte-level BPE encoding and decoding.

A text is split into pre-tokens by the tokenizer's pattern, and each pre-token is
merged on its own.  Few distinct pre-tokens make up most of any corpus, so Spark
counts them all, encodes each of the most frequent once, and sends this bounded
table back to every text, where token ids are put together in order.  Pre-tokens
outside the table are encoded where they stand.  Decoding looks ids up in the
table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.llm.batches import lists, slices, texts_by_id

# The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TABLE_SIZE = 100_000
# A task hands its counts on and starts anew at so many distinct pre-tokens.
HELD_COUNTS = 150_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merger(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """Merges a whole string as one pre-token."""
    return tiktoken.Encoding("pre-token", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    split, uses = regex.compile(PATTERN).findall, Counter()

    def full() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["word", "uses"])

    for batch in slices(batches, "text"):
        for text in batch["text"].to_pylist():
            uses.update(split(text or ""))
        if len(uses) > HELD_COUNTS:
            yield full()
            uses.clear()
    yield full()


def _merge_words(ranks: dict[bytes, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = merger(ranks).encode_ordinary
        for batch in batches:
            ids = pa.array([encode(w) for w in batch["word"].to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["word"], ids], ["word", "ids"])
    return run


class WordTable(dict):
    """Token ids by pre-token; a missing one is merged on the spot and not kept."""

    def __init__(self, table: dict[str, tuple[int, ...]], ranks: dict[bytes, int]):
        super().__init__(table)
        self.encode = merger(ranks).encode_ordinary

    def __missing__(self, word: str) -> list[int]:
        return self.encode(word)


def _encode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, table = regex.compile(PATTERN).findall, WordTable(*shared.value)
        for batch in slices(batches, "text"):
            ids = [np.fromiter(chain.from_iterable(map(table.__getitem__, split(t or ""))), np.int32) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists(np.concatenate(ids), np.array([len(i) for i in ids]))],
                                             ["doc_id", "token_ids"])
    return run


def _share_table(texts: DataFrame, ranks: dict[bytes, int], table_size: int):
    """The most frequent pre-tokens of all ``texts`` with their token ids, and the ranks, for every task."""
    frequent = texts.select("text").mapInArrow(_count, "word string, uses long").groupBy("word").agg(
        F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "word").limit(table_size)
    merged = frequent.select("word").mapInArrow(_merge_words(ranks), "word string, ids array<int>")
    table = {r.word: tuple(r.ids) for r in merged.toLocalIterator()}
    return texts.sparkSession.sparkContext.broadcast((table, ranks))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 table_size: int = TABLE_SIZE) -> DataFrame:
    """``doc_id, token_ids`` for every document, without special tokens.

    ``table_size`` bounds the table of frequent pre-tokens, not the vocabulary:
    it changes the speed, never the ids.  Null and empty texts have no tokens;
    other columns are ignored.
    """
    texts = texts_by_id(docs, id_col, text_col)
    return texts.mapInArrow(_encode(_share_table(texts, ranks, table_size)), "doc_id long, token_ids array<int>")


def _decode(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_bytes = {i: token for token, i in shared.value[1].items()}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                raw = [b"".join(map(token_bytes.__getitem__, ids.values.to_numpy().tolist())) for ids in part["token_ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["token_ids"], pa.array(raw, pa.binary())],
                                                 ["doc_id", "token_ids", "decoded"])
    return run


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for, to ``encoded (doc_id, token_ids)``."""
    shared = encoded.sparkSession.sparkContext.broadcast(({}, ranks))
    return encoded.select("doc_id", "token_ids").mapInArrow(_decode(shared), "doc_id long, token_ids array<int>, decoded binary")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda raw: hashlib.sha256(raw).hexdigest()
    for batch in batches:
        ids = [x.values.to_numpy().tolist() for x in batch["token_ids"]]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(x) for x in ids], pa.int64()), pa.array([sha(",".join(map(str, x)).encode()) for x in ids]),
             pa.array([sha(x.as_buffer()) for x in batch["decoded"]]), batch["token_ids"]],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"])


def token_round_trip(docs: DataFrame, tokenizer_dir: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``token_ids`` of every document, their number and digest, and a digest of the text decoded from them.

    The columns of ``docs`` named in ``keep`` follow unchanged.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    # The id takes the kept columns along, as the steps pass it on whatever it is.
    texts = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), *keep).alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = _share_table(texts, ranks, TABLE_SIZE)
    encode, decode = _encode(shared), _decode(shared)
    # One Python worker does all three steps; a plan step for each would hold three at once.
    done = texts.mapInArrow(lambda batches: _digest(decode(encode(batches))), f"doc_id {dict(texts.dtypes)['doc_id']}, "
                            "n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>")
    return done.select("doc_id.doc_id", *done.columns[1:], *(f"doc_id.{c}" for c in keep))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token round trip of every document."""
    return token_round_trip(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("token_ids")
