"""Batch and streaming jobs: ``python -m lectio.jobs <job> [options]``.

``run`` evaluates any named query over a folder of tables and writes it as a
Parquet snapshot.  The other jobs write several outputs or read other inputs:

* ``build-catalog``: raw exports (Parquet folder or header-CSV folders) ->
  catalog snapshot, with the count of unmapped tags reported.
* ``refresh-catalog``: stored catalog and new raw exports -> new catalog snapshot
  that keeps the ratings earned, the documents to publish and the ids to remove.
* ``submit-ratings``: catalog snapshot and request log -> new catalog
  snapshot and one outcome per request.
* ``record-votes``: a new file of votes -> the stored vote log or the quarantine, and an
  answer for each vote with its talk's mean over all votes stored so far.
* ``assign-videos`` / ``assign-classroom-talks``: classroom snapshot and
  request log -> new classroom snapshot and one outcome per request.
* ``replace-classrooms``: current and incoming classroom documents -> snapshot.
* ``ingest-csv``: the raw CSV exports -> Parquet tables with a round-trip report.
* ``export-json``: catalog or watch-next lists as JSON lines, one per talk.
* ``answer-watch-next``: saved catalog -> recommendations for all or chosen talks.
* ``answer-searches``: saved catalog and search queries -> the talks that each text finds.
* ``stream-*``: the streaming jobs, reading request files as they arrive.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectio import schemas
from lectio.functions import labels as L
from lectio.session import build_session


def _params(items: list[str]) -> dict:
    out = {}
    for item in items or []:
        key, _, value = item.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def _write(df: DataFrame, path: str, fmt: str = "parquet", sort_by: list[str] | None = None,
           reads: tuple[str, ...] = (), options: list[str] | None = None) -> None:
    """Write a full snapshot, never over a snapshot the job reads (``reads``)."""
    from lectio.sources.documents import write_snapshot
    if sort_by:
        df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    write_snapshot(df, path, fmt, dict(o.split("=", 1) for o in options or []), source_paths=reads)


def read_raw_inputs(spark: SparkSession, tables_dir: str, input_format: str):
    """The five raw exports plus the taxonomy, from Parquet tables or header-CSV folders."""
    from lectio.sources import csv as csvsrc
    from lectio.sources.tables import Tables
    t = Tables(spark, tables_dir)
    if input_format == "parquet":
        return t.talks, t.details, t.images, t.tags, t.related, t.taxonomy
    base = tables_dir.rstrip("/")
    read = {name: csvsrc.read_csv(spark, f"{base}/{name}", schemas.TABLE_SCHEMAS[name], dialect)
            for name, dialect in csvsrc.TABLE_DIALECTS.items()}
    return read["talks"], read["details"], read["images"], read["tags"], read["related"], t.taxonomy


def job_run(spark, a):
    from lectio.registry import QUERIES
    df = QUERIES[a.query](spark, a.tables, **_params(a.param))
    _write(df, a.output, sort_by=a.sort_by)


def job_build_catalog(spark, a):
    from lectio.operators import catalog as cat
    talks, details, images, tags, related, taxonomy = read_raw_inputs(spark, a.tables, a.input_format)
    if a.seed is None:
        doc = cat.build_catalog(talks, details, images, tags, related, taxonomy)
    else:
        doc = cat.build_rated_catalog(talks, details, images, tags, related, taxonomy, a.seed)
    _write(doc, a.output, a.doc_format, options=a.doc_option)
    unmapped = cat.count_unmapped_tags(tags, taxonomy).first()["unmapped"]
    print(json.dumps({"catalog": a.output, "unmapped_tags": unmapped}))


def job_refresh_catalog(spark, a):
    from lectio.operators import catalog as cat
    from lectio.operators.common import stage_table
    from lectio.sources.documents import read_documents
    stored = read_documents(spark, a.catalog, schemas.RATED_CATALOG, "parquet")
    talks, *others = read_raw_inputs(spark, a.tables, a.input_format)
    refreshed = stage_table(cat.refresh_catalog(stored, cat.build_catalog(talks, *others), cat.seed_ratings(talks, a.seed)),
                            "refreshed-catalog")
    reads = (a.catalog, a.tables)
    _write(refreshed.filter("change <> 'removed'").drop("change"), a.output_catalog, reads=reads)
    _write(refreshed.filter("change in ('added', 'changed')").drop("change"), a.output_documents, a.doc_format,
           reads=reads, options=a.doc_option)
    _write(refreshed.filter("change = 'removed'").select("_id"), a.output_removed, a.doc_format, reads=reads, options=a.doc_option)


def job_submit_ratings(spark, a):
    from lectio.operators import ratings as rt
    from lectio.sources.documents import read_documents
    from lectio.sources.tables import read_table
    catalog = read_documents(spark, a.catalog, schemas.RATED_CATALOG, "parquet")
    raw = read_table(spark, a.tables, "rating_requests")
    from lectio.operators.common import cut_lineage
    validated = cut_lineage(rt.validate_rating_requests(rt.decode_rating_requests(raw),
                                                        catalog.select(F.col("_id").alias("id"))))
    ok = validated.filter(F.col("status") == L.OK).select("seq", "talk_id", "rating")
    state = catalog.select(F.col("_id").alias("id"), "avg_rating", "num_votes")
    receipts = cut_lineage(rt.rating_receipts(ok, state, a.span))
    _write(rt.update_ratings(catalog, rt.final_states(receipts)), a.output_catalog, reads=(a.catalog,))
    outcomes = rt.request_outcomes(validated, receipts)
    _write(outcomes, a.output_outcomes, sort_by=["seq"])


def job_record_votes(spark, a):
    from lectio.operators.vote_log import record_batch
    from lectio.sources.tables import read_table
    record_batch(read_table(spark, a.tables, "votes"), a.vote_log, a.quarantine, a.output_outcomes, a.span)


def job_assign_videos(spark, a):
    from lectio.operators import classrooms as cr
    from lectio.sources.tables import read_table
    classrooms = spark.read.schema(schemas.CLASSROOMS).parquet(a.classrooms)
    from lectio.operators.common import cut_lineage
    validated = cut_lineage(cr.validate_assignments(
        cr.decode_assignment_requests(read_table(spark, a.tables, "assignment_requests")), classrooms, a.default_date))
    _write(cr.append_assignments(classrooms, validated, a.span), a.output_classrooms, reads=(a.classrooms,))
    _write(cr.assignment_outcomes(classrooms, validated, a.span), a.output_outcomes, sort_by=["seq"])


def job_assign_classroom_talks(spark, a):
    from lectio.operators import classrooms as cr
    from lectio.sources.tables import read_table
    classrooms = spark.read.schema(schemas.CLASSROOMS).parquet(a.classrooms)
    outcomes = cr.classroom_talk_outcomes(read_table(spark, a.tables, "classroom_talk_requests"), classrooms)
    lists = cr.add_assigned_talks(classrooms, outcomes, a.span).select("classroom_id", F.col("assigned_talks").alias("_new"))
    updated = classrooms.join(lists, "classroom_id", "left").select(
        *[F.col("_new").alias(c) if c == "assigned_talks" else F.col(c) for c in classrooms.columns])
    _write(updated, a.output_classrooms, reads=(a.classrooms,))
    _write(outcomes, a.output_outcomes, sort_by=["seq"])


def job_replace_classrooms(spark, a):
    from lectio.operators import classrooms as cr
    from lectio.sources.documents import read_documents
    current = read_documents(spark, a.current, schemas.CLASSROOMS, a.current_format)
    incoming = cr.with_created_at(read_documents(spark, a.incoming, schemas.CLASSROOMS, a.incoming_format))
    _write(cr.replace_classrooms(current, incoming), a.output, reads=(a.current, a.incoming))


def job_ingest_csv(spark, a):
    from lectio.sources import csv as csvsrc
    report = csvsrc.ingest_csv_tables(spark, a.csv_dir, a.output, reference_dir=a.reference)
    report.show(truncate=False)


def job_export_json(spark, a):
    from lectio.registry import QUERIES
    from lectio.sources.documents import write_json_lines
    df = QUERIES[a.query](spark, a.tables, **_params(a.param))
    if a.query == "export_watch_next_json" and a.column == "doc":
        from lectio.operators.recommend import recommendation_documents
        df = recommendation_documents(df)
    write_json_lines(df, a.output, column=a.column)


def job_answer_watch_next(spark, a):
    from lectio.operators.recommend import answer_watch_next
    from lectio.sources.documents import read_documents
    catalog = read_documents(spark, a.catalog, schemas.RATED_CATALOG, "parquet")
    ids = None if a.ids is None else spark.createDataFrame([(i,) for i in a.ids], "source_id string")
    _write(answer_watch_next(catalog, ids, a.k), a.output, sort_by=["source_id", "rank"], reads=(a.catalog,))


def job_answer_searches(spark, a):
    from lectio.operators.search import answer_searches
    from lectio.sources.documents import read_documents
    from lectio.sources.tables import read_table
    catalog = read_documents(spark, a.catalog, schemas.RATED_CATALOG, "parquet")
    _write(answer_searches(catalog, read_table(spark, a.tables, "search_queries")), a.output, sort_by=["query", "talk_id"], reads=(a.catalog, a.tables))


def job_stream(spark, a):
    from lectio.streaming import runner
    runner.run_stream_job(spark, a.job, a.source, a.tables, a.output, a.checkpoint,
                          seed=a.seed, available_now=not a.continuous, files_per_trigger=a.files_per_trigger)


def _document_arguments(parser: argparse.ArgumentParser, default: str) -> None:
    parser.add_argument("--doc-format", default=default, help="any Spark output format, such as a document store's")
    parser.add_argument("--doc-option", action="append", help="key=value option of that format")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="lectio.jobs")
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("run", help="evaluate a named query and write it as Parquet")
    r.add_argument("query"); r.add_argument("--tables", required=True); r.add_argument("--output", required=True)
    r.add_argument("--param", action="append", help="key=value query parameter")
    r.add_argument("--sort-by", nargs="*", help="range-partition and sort the output by these columns")
    r.set_defaults(fn=job_run)

    b = sub.add_parser("build-catalog")
    b.add_argument("--tables", required=True); b.add_argument("--output", required=True)
    b.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    _document_arguments(b, "parquet")
    b.add_argument("--seed", type=int, default=None, help="add seeded starting ratings")
    b.set_defaults(fn=job_build_catalog)

    rf = sub.add_parser("refresh-catalog")
    rf.add_argument("--catalog", required=True, help="the stored, rated catalog"); rf.add_argument("--tables", required=True)
    rf.add_argument("--input-format", choices=["parquet", "csv"], default="parquet")
    rf.add_argument("--output-catalog", required=True)
    rf.add_argument("--output-documents", required=True, help="added and changed talks, as whole documents")
    rf.add_argument("--output-removed", required=True, help="ids of removed talks")
    _document_arguments(rf, "json")
    rf.add_argument("--seed", type=int, default=0, help="seed of new talks' starting ratings")
    rf.set_defaults(fn=job_refresh_catalog)

    s = sub.add_parser("submit-ratings")
    s.add_argument("--tables", required=True); s.add_argument("--catalog", required=True)
    s.add_argument("--output-catalog", required=True); s.add_argument("--output-outcomes", required=True)
    s.add_argument("--span", type=int, default=1 << 20)
    s.set_defaults(fn=job_submit_ratings)

    v = sub.add_parser("record-votes")
    v.add_argument("--tables", required=True, help="folder with the new file of votes")
    v.add_argument("--vote-log", required=True, help="the stored log; a new one is begun if there is none")
    v.add_argument("--quarantine", required=True, help="the stored rejected votes"); v.add_argument("--output-outcomes", required=True)
    v.add_argument("--span", type=int, default=1 << 20)
    v.set_defaults(fn=job_record_votes)

    for name, fn in (("assign-videos", job_assign_videos), ("assign-classroom-talks", job_assign_classroom_talks)):
        c = sub.add_parser(name)
        c.add_argument("--tables", required=True); c.add_argument("--classrooms", required=True)
        c.add_argument("--output-classrooms", required=True); c.add_argument("--output-outcomes", required=True)
        c.add_argument("--default-date", default=L.DEFAULT_ASSIGNMENT_DATE)
        c.add_argument("--span", type=int, default=1 << 20)
        c.set_defaults(fn=fn)

    rc = sub.add_parser("replace-classrooms")
    rc.add_argument("--current", required=True); rc.add_argument("--incoming", required=True)
    rc.add_argument("--current-format", default="parquet"); rc.add_argument("--incoming-format", default="json")
    rc.add_argument("--output", required=True)
    rc.set_defaults(fn=job_replace_classrooms)

    ic = sub.add_parser("ingest-csv")
    ic.add_argument("--csv-dir", required=True); ic.add_argument("--output", required=True)
    ic.add_argument("--reference", default=None, help="Parquet tables to compare the read rows with")
    ic.set_defaults(fn=job_ingest_csv)

    ej = sub.add_parser("export-json")
    ej.add_argument("query", choices=["export_catalog_json", "export_watch_next_json"])
    ej.add_argument("--tables", required=True); ej.add_argument("--output", required=True)
    ej.add_argument("--column", default="doc"); ej.add_argument("--param", action="append")
    ej.set_defaults(fn=job_export_json)

    aw = sub.add_parser("answer-watch-next")
    aw.add_argument("--catalog", required=True); aw.add_argument("--output", required=True)
    aw.add_argument("--ids", nargs="*", help="talks to answer for; all when left out")
    aw.add_argument("--k", type=int, default=6)
    aw.set_defaults(fn=job_answer_watch_next)

    sq = sub.add_parser("answer-searches")
    sq.add_argument("--catalog", required=True, help="the stored, rated catalog"); sq.add_argument("--output", required=True)
    sq.add_argument("--tables", required=True, help="folder with the search queries")
    sq.set_defaults(fn=job_answer_searches)

    for name in ("stream-fold-ratings", "stream-rating-summary", "stream-daily-vote-counts", "stream-assignments"):
        st = sub.add_parser(name)
        st.add_argument("--source", required=True, nargs="+", help="folder(s) the request files arrive in")
        st.add_argument("--tables", required=True, help="folder of the static tables")
        st.add_argument("--output", required=True); st.add_argument("--checkpoint", required=True)
        st.add_argument("--seed", type=int, default=0)
        st.add_argument("--continuous", action="store_true", help="keep running instead of draining once")
        st.add_argument("--files-per-trigger", type=int, default=100)
        st.set_defaults(fn=job_stream)

    p.add_argument("--large-input", action="store_true", help="use the settings for very large inputs")
    a = p.parse_args(argv)
    spark = build_session(f"lectio-{a.job}", large_input=a.large_input)
    a.fn(spark, a)
    return 0


if __name__ == "__main__":
    sys.exit(main())
