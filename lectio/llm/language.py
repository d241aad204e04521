"""Languages of a document as a mixture.

Each word gets its likelihood under every known language from letter trigrams that
Spark counts over labelled texts.  Expectation-maximisation then estimates which
share of a document's words each language wrote.  A language stays in the mixture
only if it raises the likelihood by more than a penalty that grows with the
logarithm of the text's length, so stray names and loan words add none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio.llm.batches import slices, texts_by_id

CODES = 64  # letters of any script fall into 63 classes by their UTF-8 bytes; 0 is everything else
STEPS = 8
PENALTY = 4.0  # per further language, times the logarithm of the number of words
UNKNOWN = "und"


def _letter_codes() -> np.ndarray:
    code = np.zeros(256, np.int32)
    for upper, lower in zip(range(65, 91), range(97, 123), strict=True):
        code[upper] = code[lower] = lower - 96
    code[0x80:0xC0] = 27 + np.arange(64) % 32  # Latin letters and their capitals differ by 32
    code[0xC0:] = 59 + np.arange(64) % 5
    return code


LETTER_CODES = _letter_codes()


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The trigram around every letter, the word it belongs to, and the text of each word."""
    raw = [b" %b " % (t or "").encode() for t in texts]
    codes = LETTER_CODES[np.frombuffer(b"".join(raw), np.uint8)]
    at = np.flatnonzero(codes)
    grams = (codes[at - 1] * CODES + codes[at]) * CODES + codes[at + 1]
    begins = codes[at - 1] == 0
    ends = np.cumsum([len(r) for r in raw])
    return grams, np.flatnonzero(begins), np.searchsorted(ends, at[begins], "right")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text"):
        langs = np.array(batch["lang"].to_pylist())
        texts = batch["text"].to_pylist()
        for lang in set(langs.tolist()):
            grams = _trigrams([texts[i] for i in np.flatnonzero(langs == lang)])[0]
            totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=CODES**3)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen)), pa.array(seen), pa.array(counts[seen])],
                                         ["lang", "gram", "uses"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and log-probabilities, one row of ``CODES**3`` trigrams each, from ``labelled (text, lang)``."""
    counted = labelled.where("lang is not null and text is not null").select("text", "lang").mapInArrow(
        _count, "lang string, gram long, uses long").groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    table = counted.toPandas()  # at most CODES**3 rows for each language
    names = sorted(table["lang"].unique())
    counts = np.full((len(names), CODES**3), 0.02)
    counts[[names.index(x) for x in table["lang"]], table["gram"]] += table["uses"]
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(words: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Language shares of each text from the log-likelihoods ``words`` (languages x words)."""
    count = np.bincount(owner, minlength=texts)
    top = words.max(axis=0)
    likely = np.exp(words - top)
    totals = lambda values: np.bincount(owner, values, minlength=texts)
    share = np.full((len(words), texts), 1 / len(words))
    for _ in range(STEPS):
        joint = likely * share[:, owner]
        joint /= joint.sum(axis=0)
        share = np.stack([totals(row) for row in joint]) / np.maximum(count, 1)
    # The k largest shares, for each k, compete by penalised likelihood.
    order = np.argsort(-share, axis=0, kind="stable")
    best, chosen = np.full(texts, -np.inf), np.zeros_like(share)
    allowed = np.zeros_like(share)
    for k in range(len(words)):
        allowed[order[k], np.arange(texts)] = 1
        trial = np.maximum(share, 1e-9) * allowed
        trial /= trial.sum(axis=0)
        fit = totals(np.log(np.maximum((likely * trial[:, owner]).sum(axis=0), 1e-300))) - PENALTY * k * np.log(count + 1)
        chosen = np.where(fit > best, trial, chosen)
        best = np.maximum(fit, best)
    return np.where(count > 0, chosen, 0)


def _identify(names: list[str], model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1_000_000):
            texts = batch["text"].to_pylist()
            grams, begins, owner = _trigrams(texts)
            share = np.zeros((len(names), len(texts)))
            if len(names) and len(begins):
                words = np.stack([np.add.reduceat(row[grams], begins) for row in model]).astype(np.float64)
                share = mixtures(words, owner, len(texts))
            rows = []
            for text, column in zip(texts, share.T.tolist(), strict=True):
                known = column if any(column) and (text.isascii() or any(map(str.isalpha, text))) else []
                rows.append(sorted(((n, s) for n, s in zip(names, known, strict=False) if s > 0), key=lambda x: (-x[1], x[0])))
            kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([[{"lang": n, "share": s} for n, s in r] for r in rows], kind)], ["doc_id", "languages"])
    return run


def document_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, languages``: the languages of each document with their shares, largest first.

    ``labelled (text, lang)`` teaches the languages.  The list is empty for texts
    that are null or hold no letter, and for all if nothing is labelled.  Equal
    shares rank by name; other columns are ignored.
    """
    names, model = learn_languages(labelled)
    return texts_by_id(docs, id_col, text_col).mapInArrow(
        _identify(names, model), "doc_id long, languages array<struct<lang string, share double>>")


def main_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document; those whose crc32 leaves 2 modulo 4 teach nothing."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = document_languages(docs, docs.where(~held_out)).withColumn("main", F.get("languages", F.lit(0)))
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("main.lang", F.lit(UNKNOWN)).alias("lang_pred"),
                        F.coalesce("main.share", F.lit(0.0)).alias("score"), "languages")
