"""Held-out accuracy on the tables, and mixed and odd texts made up for the test."""

from __future__ import annotations

from lectio.llm.language import document_languages, main_languages

ENGLISH = "the weather this morning was better than they had thought and the children went down to the river with their friends "
GERMAN = "das wetter war heute morgen besser als sie gedacht hatten und die kinder gingen mit ihren freunden zum fluss hinunter "


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = main_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows) > 100


def test_mixed_and_odd_texts(spark):
    labelled = spark.createDataFrame([(ENGLISH * 5, "en"), (GERMAN * 5, "de"), (None, "fr"), ("x", None)], "text string, lang string")
    texts = [None, "", "12 — ?!", ENGLISH, GERMAN, ENGLISH * 6 + GERMAN * 3, ENGLISH * 6 + "wetter", ENGLISH * 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, languages string")
    got = {r.doc_id: [x.lang for x in r.languages] for r in document_languages(docs, labelled).collect()}
    assert got == {0: [], 1: [], 2: [], 3: ["en"], 4: ["de"], 5: ["en", "de"], 6: ["en"], 7: ["en"]}
    assert document_languages(docs.limit(0), labelled.limit(0)).collect() == []
