"""Token ids in Parquet files that can be read in part.

Documents lie in ascending id order over the files and within them.  Their tokens are
one list column whose few distinct values fill dictionary pages, at about two bytes
a token; document ids and offsets rise steadily and are delta encoded.  Row groups of a
set size, short pages and the page index, which holds each page's least and greatest
id, let a reader fetch some documents' tokens, or ids and lengths alone, and skip the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lectio.llm.batches import lists, slices
from lectio.session import scratch_path

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
# A worker forgets the words it has seen when it holds more than this.
HELD_WORDS = 300_000
SLICE_BYTES = 4_000_000

# No token reaches over a space that something else than white space follows.
WORD = re.compile(r" (?=\S)")


class WordEncoder:
    """Encodes texts as the tokenizers library does, but sends it each distinct word once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.library.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True  # Ġ is the space
        self.known: dict[str, bytes] = {}

    def pieces(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        return [array("i", e.ids).tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Remember the ids that each of ``words`` has after a space."""
        new = [w for w in words if w not in self.known]
        plain = [w for w in new if w and not w[0].isspace() and " " not in w]
        if plain:
            # All go as one text, which is much faster; each word starts at the only token that holds a space.
            ids = np.frombuffer(self.pieces(["".join(f" {w}" for w in plain)])[0], np.int32)
            cuts = [*(4 * np.flatnonzero(self.spaced[ids])).tolist(), ids.nbytes]
            raw = ids.tobytes()
            self.known.update((w, raw[a:b]) for w, a, b in zip(plain, cuts[:-1], cuts[1:], strict=True))
        others = [w for w in new if w not in self.known]
        self.known.update(zip(others, self.pieces([f" {w}" for w in others]), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has."""
        if len(self.known) > HELD_WORDS:
            self.known.clear()
        texts = pc.fill_null(texts, "")
        words = pc.split_pattern(texts, " ")
        # White space after a space stays with it.
        spaced = pc.match_substring_regex(texts, r" [\s\pZ\x0b\x1c-\x1f\x{85}]| $").to_numpy(zero_copy_only=False)
        if spaced.any():
            cut = pa.array([WORD.split(t) for t in texts.filter(pa.array(spaced)).to_pylist()], words.type)
            place = np.where(spaced, len(texts) + np.cumsum(spaced) - 1, np.arange(len(texts)))
            words = pa.concat_arrays([words, cut]).take(pa.array(place))
        ends = np.cumsum(pc.list_value_length(words).to_numpy())
        begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(distinct)
        # The first word of a text has no space before it.
        ids = [*map(self.known.__getitem__, distinct), *self.pieces(flat.take(pa.array(begins)).cast(pa.string()).to_pylist())]
        which = flat.indices.to_numpy().copy()
        which[begins] = np.arange(len(distinct), len(ids))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = lists(np.frombuffer(b"".join(ids), np.int32), sizes)
        counts = np.concatenate([[0], np.cumsum(sizes[which])])
        return table.take(pa.array(which)).flatten().to_numpy(), counts[ends] - counts[begins]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_json)


def _encode(tokenizer, end_id: int):
    """Tokens of a partition in document order, each document with the number of tokens before it in the partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held = word_encoder(tokenizer.value), 0
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, sizes = encoder.encode(batch["text"])
            ends = np.cumsum(sizes)
            tokens = lists(np.insert(ids, ends, end_id), sizes + 1)
            after = held + ends + np.arange(1, len(ends) + 1)
            yield pa.RecordBatch.from_arrays([batch["part"], batch["doc_id"], pa.array(after - sizes - 1), pa.array(sizes + 1), tokens],
                                             ["part", "doc_id", "before", "n_tokens", "token_ids"])
            held = int(after[-1])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text", row_group_bytes: int = ROW_GROUP_BYTES, page_rows: int = PAGE_ROWS) -> None:
    """Write every document's token ids, ``end_id`` last, to Parquet files below ``path`` in ascending id order.

    ``tokenizer_json`` is the content of a tokenizer file.  Null and empty texts have
    the end id alone; documents without an id come first; documents that share an id
    lie side by side, ordered by a hash of their text.  Other columns are ignored; an
    empty table gives files without rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    placed = texts.repartitionByRange(*order).sortWithinPartitions(*order).select(F.spark_partition_id().alias("part"), "doc_id", "text")
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    encoded = placed.mapInArrow(_encode(tokenizer, end_id), "part int, doc_id long, before long, n_tokens long, token_ids array<int>")
    layout = {"parquet.block.size": row_group_bytes, "parquet.page.row.count.limit": page_rows, "parquet.writer.version": "v2"}
    # Without a dictionary, version 2 pages hold the differences between neighbours.
    layout |= {f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "before", "n_tokens")}
    encoded.write.options(**layout).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` of written documents; ``start`` counts the tokens of all documents before.

    Columns that are not used are not read, and a condition on ``doc_id`` skips row groups and pages.
    """
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("_begin"))  # one row for each file
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("_begin") + F.col("before")).alias("start"), "n_tokens", "token_ids")


def _checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4", copy=False)) for ids in batch["token_ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and a CRC-32 of the token ids as little-endian 32-bit integers, to compare copies of the files."""
    return tokens.mapInArrow(_checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def written_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the tokens of every document, and return where each lies in the files and its checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, tokenizer_json)
    return with_checksums(read_token_files(spark, path))
