"""The command-line jobs write what the query functions compute."""

from __future__ import annotations

from lectio import jobs, schemas
from lectio.plans import classrooms as class_plans
from lectio.plans import ratings as rating_plans
from lectio.plans import recommend
from lectio.sources import csv as csvsrc
from lectio.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_run_and_build_catalog_from_csv(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.main(["run", "watch_next", "--tables", tables, "--output", f"{scratch}/wn", "--sort-by", "source_id", "rank"])
    assert _rows(spark.read.parquet(f"{scratch}/wn")) == _rows(recommend.watch_next(spark, tables))
    for name, dialect in csvsrc.TABLE_DIALECTS.items():
        csvsrc.write_csv(read_table(spark, tables, name), f"{scratch}/raw/{name}", dialect)
    spark.read.parquet(f"{tables}/taxonomy.parquet").write.parquet(f"{scratch}/raw/taxonomy.parquet")
    jobs.main(["build-catalog", "--tables", f"{scratch}/raw", "--input-format", "csv", "--seed", "0",
               "--output", f"{scratch}/catalog"])
    from lectio.plans import catalog as catalog_plans
    built = spark.read.schema(schemas.RATED_CATALOG).parquet(f"{scratch}/catalog")
    expected = catalog_plans.build_rated_catalog(spark, tables)
    norm = lambda df: sorted(repr(tuple("" if v is None else v for v in r)) for r in df.collect())
    assert norm(built) == norm(expected)


def test_submit_ratings_and_assignments(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    from lectio.plans import catalog as catalog_plans
    catalog_plans.build_rated_catalog(spark, tables).write.parquet(f"{scratch}/catalog-v1")
    jobs.main(["submit-ratings", "--tables", tables, "--catalog", f"{scratch}/catalog-v1",
               "--output-catalog", f"{scratch}/catalog-v2", "--output-outcomes", f"{scratch}/outcomes"])
    assert _rows(spark.read.parquet(f"{scratch}/outcomes")) == _rows(rating_plans.submit_ratings(spark, tables))
    assert _rows(spark.read.parquet(f"{scratch}/catalog-v2").select("_id", "avg_rating", "num_votes")) == \
        _rows(rating_plans.update_ratings(spark, tables).select("_id", "avg_rating", "num_votes"))
    after = recommend.watch_next_after_ratings(spark, tables)
    jobs.main(["answer-watch-next", "--catalog", f"{scratch}/catalog-v2", "--output", f"{scratch}/answers"])
    answers = spark.read.parquet(f"{scratch}/answers")
    assert _rows(answers.filter("rank is not null").select(after.columns)) == _rows(after)
    chosen = after.first()["source_id"]
    jobs.main(["answer-watch-next", "--catalog", f"{scratch}/catalog-v2", "--output", f"{scratch}/chosen",
               "--ids", chosen, "", "no such talk"])
    few = spark.read.parquet(f"{scratch}/chosen")
    assert _rows(few.filter("rank is not null").select(after.columns)) == _rows(after.filter(after.source_id == chosen))
    assert _rows(few.filter("rank is null").select("source_id", "status")) == [("", "missing"), ("no such talk", "not_found")]
    read_table(spark, tables, "classrooms").write.parquet(f"{scratch}/classes-v1")
    jobs.main(["assign-videos", "--tables", tables, "--classrooms", f"{scratch}/classes-v1",
               "--output-classrooms", f"{scratch}/classes-v2", "--output-outcomes", f"{scratch}/assign"])
    assert _rows(spark.read.parquet(f"{scratch}/assign")) == _rows(class_plans.assign_videos(spark, tables))
    assert _rows(spark.read.parquet(f"{scratch}/classes-v2")) == _rows(class_plans.append_assignments(spark, tables))
    jobs.main(["record-votes", "--tables", tables, "--vote-log", f"{scratch}/log", "--quarantine", f"{scratch}/q",
               "--output-outcomes", f"{scratch}/votes"])
    outcomes = spark.read.parquet(f"{scratch}/votes")
    assert spark.read.parquet(f"{scratch}/log").count() == outcomes.filter("status = 'ok'").count()
    assert spark.read.parquet(f"{scratch}/q").count() == outcomes.filter("status <> 'ok'").count()


def test_refreshing_keeps_ratings_and_publishes_changes(spark, data_root, scratch):
    from pyspark.sql import functions as F

    from lectio.plans import catalog as catalog_plans
    tables = f"{data_root}/sf0.001"
    whole = catalog_plans.build_rated_catalog(spark, tables)
    new, edited, *_ = sorted(r._id for r in whole.select("_id").collect())
    stored = whole.filter(F.col("_id") != new).withColumn("avg_rating", F.lit(9.9)).withColumn(
        "title", F.when(F.col("_id") == edited, "another title").otherwise(F.col("title")))
    gone = stored.filter(F.col("_id") == edited).withColumn("_id", F.lit("no longer exported"))
    stored.union(gone).write.parquet(f"{scratch}/v1")

    def refresh(before, after):
        jobs.main(["refresh-catalog", "--catalog", f"{scratch}/{before}", "--tables", tables, "--output-catalog", f"{scratch}/{after}",
                   "--output-documents", f"{scratch}/{after}-docs", "--output-removed", f"{scratch}/{after}-gone",
                   "--doc-option", "compression=gzip"])
        return (spark.read.parquet(f"{scratch}/{after}"),
                *({r._id for r in spark.read.schema("_id string").json(f"{scratch}/{after}-{part}").collect()} for part in ("docs", "gone")))

    second, published, removed = refresh("v1", "v2")
    assert published == {new, edited} and removed == {"no longer exported"}
    seeded = {r._id: r.avg_rating for r in whole.collect()}
    assert {r._id: r.avg_rating for r in second.collect()} == {i: seeded[i] if i == new else 9.9 for i in seeded}
    third, published, removed = refresh("v2", "v3")
    assert not published and not removed and _rows(third) == _rows(second)


def test_jobs_refuse_to_overwrite_their_input(spark, data_root, scratch):
    import pytest
    tables = f"{data_root}/sf0.001"
    read_table(spark, tables, "classrooms").write.parquet(f"{scratch}/classes")
    with pytest.raises(ValueError):
        jobs.main(["assign-videos", "--tables", tables, "--classrooms", f"{scratch}/classes",
                   "--output-classrooms", f"{scratch}/classes", "--output-outcomes", f"{scratch}/o"])
    assert spark.read.parquet(f"{scratch}/classes").count() == read_table(spark, tables, "classrooms").count()


def test_export_ingest_replace_and_talk_lists(spark, data_root, scratch):
    import json

    from pyspark.sql import functions as F

    from lectio.plans import catalog as catalog_plans
    tables = f"{data_root}/sf0.001"
    jobs.main(["export-json", "export_catalog_json", "--tables", tables, "--output", f"{scratch}/docs"])
    lines = [json.loads(r.value) for r in spark.read.text(f"{scratch}/docs").collect()]
    assert sorted(d["_id"] for d in lines) == sorted(r._id for r in catalog_plans.build_catalog(spark, tables).collect())
    jobs.main(["export-json", "export_watch_next_json", "--tables", tables, "--output", f"{scratch}/lists"])
    lists = {d["source_id"]: d["watch_next"] for d in (json.loads(r.value) for r in spark.read.text(f"{scratch}/lists").collect())}
    assert lists == {r.source_id: json.loads(r.body) for r in recommend.export_watch_next_json(spark, tables).collect()}
    for name, dialect in csvsrc.TABLE_DIALECTS.items():
        csvsrc.write_csv(read_table(spark, tables, name), f"{scratch}/csv/{name}", dialect)
    jobs.main(["ingest-csv", "--csv-dir", f"{scratch}/csv", "--output", f"{scratch}/ingested", "--reference", tables])
    assert spark.read.parquet(f"{scratch}/ingested/talks.parquet").count() == read_table(spark, tables, "talks").count()
    classes = read_table(spark, tables, "classrooms")
    classes.write.parquet(f"{scratch}/current")
    classes.limit(2).write.json(f"{scratch}/incoming")
    jobs.main(["replace-classrooms", "--current", f"{scratch}/current", "--incoming", f"{scratch}/incoming",
               "--output", f"{scratch}/replaced"])
    replaced = spark.read.parquet(f"{scratch}/replaced")
    incoming_names = [r.name for r in classes.limit(2).collect()]
    assert replaced.filter(F.col("name").isin(incoming_names)).count() == 2
    jobs.main(["assign-classroom-talks", "--tables", tables, "--classrooms", f"{scratch}/current",
               "--output-classrooms", f"{scratch}/with-talks", "--output-outcomes", f"{scratch}/talk-outcomes"])
    assert _rows(spark.read.parquet(f"{scratch}/talk-outcomes")) == _rows(class_plans.assign_classroom_talks(spark, tables))
    lists = {r.classroom_id: r.assigned_talks for r in class_plans.add_assigned_talks(spark, tables).collect()}
    written = {r.classroom_id: r.assigned_talks for r in spark.read.parquet(f"{scratch}/with-talks").collect()}
    assert written == lists


def test_stream_job_command(spark, data_root, scratch):
    from lectio.streaming import runner
    tables = f"{data_root}/sf0.001"
    read_table(spark, tables, "rating_requests").coalesce(1).write.parquet(f"{scratch}/in")
    jobs.main(["stream-fold-ratings", "--source", f"{scratch}/in", "--tables", tables, "--output", f"{scratch}/out",
               "--checkpoint", f"{scratch}/ck"])
    got = _rows(runner.fold_result(spark, f"{scratch}/out"))
    assert got == _rows(rating_plans.fold_ratings(spark, tables).select("id", "avg_rating", "num_votes"))


def test_requested_answers_equal_the_lists_after_the_rating_fold(spark, data_root):
    tables = f"{data_root}/odd"
    answers = recommend.answer_watch_next(spark, tables)
    asked = read_table(spark, tables, "classroom_talk_requests").selectExpr("talk_id as source_id").distinct()
    after = recommend.watch_next_after_ratings(spark, tables)
    assert _rows(answers.filter("rank is not null").select(after.columns)) == _rows(after.join(asked, "source_id", "left_semi"))
    assert _rows(answers.select("source_id").distinct()) == _rows(asked)
