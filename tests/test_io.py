"""Round trips through the CSV dialects and the document formats."""

from __future__ import annotations

import json

from lectio import schemas
from lectio.plans import catalog as catalog_plans
from lectio.sources import csv as csvsrc
from lectio.sources.documents import json_documents, read_documents, write_json_lines, write_snapshot
from lectio.sources.tables import read_table

TRICKY = ['plain', 'say "hi", ok', "two\nlines", "crlf\r\nend", " padded ", "tab\tin", "caffè ☕", "", None,
          "a,b;c", 'ends with quote"', "back\\slash"]


def test_csv_dialect_round_trip(spark, scratch):
    rows = [(str(i), v, v, v, v) for i, v in enumerate(TRICKY)]
    talks = spark.createDataFrame(rows, schemas.TALKS)
    for dialect in ("quoted", "quoted_multiline"):
        path = f"{scratch}/{dialect}"
        csvsrc.write_csv(talks, path, dialect)
        back = csvsrc.read_csv(spark, path, schemas.TALKS, "quoted_multiline")
        report = csvsrc.round_trip_report("talks", talks, back).first()
        assert (report.rows, report.mismatched) == (len(rows), 0)
    plain_rows = [(str(i), v) for i, v in enumerate(TRICKY) if v is None or "\n" not in v]
    tags = spark.createDataFrame(plain_rows, schemas.TAGS)
    csvsrc.write_csv(tags, f"{scratch}/plain", "plain")
    back = csvsrc.read_csv(spark, f"{scratch}/plain", schemas.TAGS, "plain")
    report = csvsrc.round_trip_report("tags", tags, back).first()
    assert (report.rows, report.mismatched) == (len(plain_rows), 0)


def test_ingest_reports_every_export(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    for name, dialect in csvsrc.TABLE_DIALECTS.items():
        csvsrc.write_csv(read_table(spark, tables, name), f"{scratch}/csv/{name}", dialect)
    report = {r.table: (r.rows, r.mismatched) for r in
              csvsrc.ingest_csv_tables(spark, f"{scratch}/csv", f"{scratch}/out", reference_dir=tables).collect()}
    for name in csvsrc.TABLE_DIALECTS:
        assert report[name] == (read_table(spark, tables, name).count(), 0)


def test_catalog_json_documents_parse_back(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    catalog = catalog_plans.build_catalog(spark, tables)
    docs = json_documents(catalog)
    write_json_lines(docs, f"{scratch}/docs")
    back = read_documents(spark, f"{scratch}/docs", schemas.CATALOG, "json")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, catalog.collect()))
    first = json.loads(docs.first().doc)
    assert set(first) == set(schemas.CATALOG.fieldNames())


def test_snapshot_refuses_to_overwrite_its_source(spark, scratch):
    df = spark.range(3)
    write_snapshot(df, f"{scratch}/snap")
    try:
        write_snapshot(df, f"{scratch}/snap/", source_paths=(f"{scratch}/snap",))
    except ValueError:
        pass
    else:
        raise AssertionError("overwrite of the source snapshot was allowed")


def test_watch_next_json_parses_back_to_the_rows(spark, data_root):
    from lectio.plans import recommend
    tables = f"{data_root}/odd"
    bodies = {r.source_id: json.loads(r.body) for r in recommend.export_watch_next_json(spark, tables).collect()}
    rows = {}
    for r in recommend.watch_next(spark, tables).orderBy("source_id", "rank").collect():
        rows.setdefault(r.source_id, []).append({
            "id": r.id, "title": r.title, "speaker": r.speaker, "image": r.image, "subjects": r.subjects,
            "rating": r.rating, "scores": {"subject_match": r.scores.subject_match, "tag_match": r.scores.tag_match},
            "reason": r.reason})
    talks = {r.id for r in spark.read.parquet(f"{tables}/talks.parquet").select("id").collect()}
    assert set(bodies) == talks
    assert all(bodies[k] == rows.get(k, []) for k in talks)


def test_csv_files_bind_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,tag\n1,x\n")
    (tmp_path / "b.csv").write_text("tag,id\ny,2\n")
    (tmp_path / "c.csv").write_text("note,tag,id\nn,z,3\n")
    for dialect in csvsrc.DIALECTS:
        back = csvsrc.read_csv(spark, str(tmp_path), schemas.TAGS, dialect).select("id", "tag").collect()
        assert sorted(map(tuple, back)) == [("1", "x"), ("2", "y"), ("3", "z")]
