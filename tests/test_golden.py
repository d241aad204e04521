"""Small hand-built cases with expected values worked out by hand."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from lectio import schemas
from lectio.functions.text import clean_description
from lectio.operators import catalog as cat
from lectio.operators import classrooms as cr
from lectio.operators import ratings as rt
from lectio.operators import recommend as rec
from lectio.operators import vote_log
from lectio.operators import votes as vt
from lectio.sources import csv as csvsrc

TAXONOMY = [(1, "scienze", "physics"), (2, "storia", "history"), (6, "matematica", "math"),
            (6, "matematica", "data"), (6, "matematica", "statistics"), (6, "matematica", "logic"),
            (6, "matematica", "geometry")]
TAGS = {"1": ["math", "physics", "data", "zzz"], "2": ["physics", "math"], "3": ["math", "data", "zzz", "zzz"],
        "4": ["statistics"], "5": ["logic"], "6": ["history"], "7": ["zzz"], "8": [], "9": ["geometry"]}
RATINGS = {"1": 6.0, "2": 2.0, "3": 7.0, "4": 7.0, "5": 7.0, "6": 9.9, "7": 5.0, "8": None, "9": 8.0}
RELATED = {"1": ["b", "b", "c", "d", "e", "f", "g", "i", "ghost"], "7": ["g", "h"]}
SLUGS = dict(zip("123456789", "abcdefghi"))


def small_catalog(spark):
    talks = spark.createDataFrame([(i, s, f"speaker {i}", f"title {i}", f"https://example.org/{s}")
                                   for i, s in SLUGS.items()], schemas.TALKS)
    details = spark.createDataFrame([], schemas.DETAILS)
    images = spark.createDataFrame([(i, f"https://example.org/{i}.jpg") for i in SLUGS], schemas.IMAGES)
    tags = spark.createDataFrame([(i, t) for i, ts in TAGS.items() for t in ts], schemas.TAGS)
    related = spark.createDataFrame([(i, s) for i, ss in RELATED.items() for s in ss], schemas.RELATED)
    taxonomy = spark.createDataFrame(TAXONOMY, schemas.TAXONOMY)
    catalog = cat.build_catalog(talks, details, images, tags, related, taxonomy)
    ratings = spark.createDataFrame([(i, r, 1) for i, r in RATINGS.items()], "id string, avg_rating double, num_votes bigint")
    return talks, tags, taxonomy, catalog, cat.add_ratings(catalog, ratings)


def test_catalog_subjects_cards_and_unmapped(spark):
    talks, tags, taxonomy, catalog, _ = small_catalog(spark)
    rows = {r["_id"]: r for r in catalog.collect()}
    assert rows["1"]["subjects"] == ["scienze", "matematica"]
    assert rows["3"]["subjects"] == ["matematica"]
    assert rows["6"]["subjects"] == ["storia"]
    assert rows["7"]["subjects"] == ["Interdisciplinare"]
    assert rows["8"]["subjects"] == ["Interdisciplinare"]
    assert rows["8"]["tags"] is None
    assert rows["3"]["tags"] == ["data", "math", "zzz", "zzz"]
    assert len(rows["1"]["related_videos_data"]) == 8
    assert [c["id"] for c in rows["1"]["related_videos_data"]].count("2") == 2
    assert rows["2"]["related_videos_data"] is None
    assert [r["tag"] for r in cat.unmapped_tags(tags, taxonomy).collect()] == ["zzz"]


def test_watch_next_ranking(spark):
    *_, rated = small_catalog(spark)
    got = [(r.source_id, r.rank, r.id, r.scores.subject_match, r.rating, r.scores.tag_match, r.reason)
           for r in rec.watch_next(rated, 6).orderBy("source_id", "rank").collect()]
    shared = "Scelto perché affine a "
    assert got == [
        ("1", 1, "2", 2, 2.0, 2, shared + "scienze"),
        ("1", 2, "9", 1, 8.0, 0, shared + "matematica"),
        ("1", 3, "3", 1, 7.0, 3, shared + "matematica"),
        ("1", 4, "4", 1, 7.0, 0, shared + "matematica"),
        ("1", 5, "5", 1, 7.0, 0, shared + "matematica"),
        ("1", 6, "6", 0, 9.9, 0, "Consigliato dalla community"),
        ("7", 1, "7", 1, 5.0, 1, shared + "Interdisciplinare"),
        ("7", 2, "8", 1, 0.0, 0, shared + "Interdisciplinare"),
    ]


def test_clean_description(spark):
    df = spark.createDataFrame([(" a\r\n\tb   c ",), ("\n\t",), (None,), ("a b",)], "d string")
    got = [r[0] for r in df.select(clean_description(F.col("d"))).collect()]
    assert got == ["a b c", "", None, "a b"]


def test_csv_dialects(spark, scratch):
    (open(f"{scratch}/talks.csv", "w", encoding="utf-8")
     .write('title,id,extra\n"say ""hi"", ok",1,x\n"",2,\n3title,3\n'))
    talks = csvsrc.read_csv(spark, f"{scratch}/talks.csv", schemas.TALKS, "quoted").orderBy("id").collect()
    assert [(r.id, r.title, r.slug) for r in talks] == [("1", 'say "hi", ok', None), ("2", None, None),
                                                        ("3", "3title", None)]
    open(f"{scratch}/details.csv", "w", encoding="utf-8").write('id,description\n1,"line one\nline two"\n2,x\n')
    multi = csvsrc.read_csv(spark, f"{scratch}/details.csv", schemas.DETAILS, "quoted_multiline").collect()
    assert len(multi) == 2 and sorted(r.description for r in multi) == ["line one\nline two", "x"]
    single = csvsrc.read_csv(spark, f"{scratch}/details.csv", schemas.DETAILS, "quoted").collect()
    assert len(single) == 3


FOLD_CASES = [
    ((8.0, 3), [5.0], (7.2, 4)),
    ((9.9, 0), [2.0], (2.0, 1)),
    ((5.0, 100), [10.0] * 100, (5.0, 200)),
    (None, [7.0, 8.0, 7.0, 7.0], (7.2, 4)),
    (None, [1.0, 1.0, 1.0, 6.0], (2.2, 4)),
    (None, [6.0, 1.0, 1.0, 1.0], (2.3, 4)),
]


def test_fold_cases(spark):
    votes, states = [], []
    for i, (start, ratings, _) in enumerate(FOLD_CASES):
        if start:
            states.append((f"t{i}", start[0], start[1]))
        votes += [(1000 * i + j, f"t{i}", r) for j, r in enumerate(ratings)]
    v = spark.createDataFrame(votes, "seq bigint, talk_id string, rating double")
    s = spark.createDataFrame(states, "id string, avg_rating double, num_votes bigint")
    got = {r.id: (r.avg_rating, r.num_votes) for r in rt.fold_states(v, s).collect()}
    assert got == {f"t{i}": exp for i, (_, _, exp) in enumerate(FOLD_CASES)}


def test_vote_log_summary_and_validation(spark):
    rows = [(1, "a", 7.0), (2, "a", 8.0), (3, "a", 7.0), (4, "a", 7.0)]
    rows += [(10 + i, "b", 1.0) for i in range(17)] + [(40 + i, "b", 2.0) for i in range(3)]
    rows += [(60, "c", 0.0), (61, "c", 11.0), (62, "c", None), (63, "", 5.0), (64, "c", 7.5), (65, "c", 10.0),
             (66, "c", 1.0), (67, "zz", 5.0), (68, "zz", 11.0)]
    votes = spark.createDataFrame([(s, None, t, "s1", r) for s, t, r in rows], schemas.VOTES)
    summary = {r.talk_id: (r.avg_rating, r.total_votes) for r in vt.rating_summary(votes).collect()}
    assert summary["a"] == (7.3, 4) and summary["b"] == (1.1, 20)
    talks = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    status = {r.seq: r.status for r in vt.validate_votes(votes, talks).collect()}
    assert [status[s] for s in (64, 65, 66)] == ["ok"] * 3
    assert [status[s] for s in (60, 61)] == ["out_of_range"] * 2
    assert [status[s] for s in (62, 63)] == ["missing_field"] * 2
    assert status[67] == "not_found" and status[68] == "out_of_range"


def test_assignment_ordering(spark):
    classrooms = spark.createDataFrame([("c1", "A", [], None, None, None)], schemas.CLASSROOMS)
    # Made-up request bodies; seq 2 omits the date, seq 4 has an empty email.
    bodies = [
        (1, {"class_name": "A", "prof_email": "p@example.org", "video_id": "10", "date": "2026-01-09"}),
        (2, {"class_name": "A", "prof_email": "q@example.org", "video_id": "20"}),
        (3, {"class_name": "A", "prof_email": "r@example.org", "video_id": "10", "date": "2026-01-02"}),
        (4, {"class_name": "A", "prof_email": "", "video_id": "30", "date": "2026-01-03"}),
        (5, {"class_name": "B", "prof_email": "p@example.org", "video_id": "40", "date": "2026-01-04"}),
    ]
    raw = spark.createDataFrame([(s, None, json.dumps(b)) for s, b in bodies], schemas.RAW_REQUESTS)
    validated = cr.validate_assignments(cr.decode_assignment_requests(raw), classrooms)
    status = {r.seq: r.status for r in validated.collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "missing_field", 5: "not_found"}
    updated = cr.append_assignments(classrooms, validated, span=2)
    row = updated.first()
    assert [a.video_id for a in row.assignments] == ["10", "20", "10"]
    assert row.assignments[1].date == "2026-01-06"
    assert cr.count_assigned(updated).first().assigned_videos == 2
    assert cr.classroom_video_ids(updated).first().video_ids == ["10", "20", "10"]
    latest = [(r.video_id, r.prof_email, r.date) for r in cr.latest_assignments(updated).orderBy("first_pos").collect()]
    assert latest == [("10", "r@example.org", "2026-01-02"), ("20", "q@example.org", "2026-01-06")]
    outcomes = {r.seq: r.entry_index for r in cr.assignment_outcomes(classrooms, validated, span=2).collect()}
    assert outcomes == {1: 0, 2: 1, 3: 2, 4: None, 5: None}
    adds = spark.createDataFrame([(1, None, "c1", "10"), (2, None, "c1", "20"), (3, None, "c1", "10")],
                                 schemas.CLASSROOM_TALK_REQUESTS)
    talks = cr.add_assigned_talks(classrooms, cr.classroom_talk_outcomes(adds, classrooms)).first()
    assert talks.assigned_talks == ["10", "20"] and talks.talks_added == 2


def test_lookup_by_name_and_defaults(spark, scratch):
    classrooms = spark.createDataFrame([("c2", "A", ["s1", "s2"], None, None, None), ("c1", "A", None, None, None, None),
                                        ("c3", "B", None, None, None, None)], schemas.CLASSROOMS)
    requests = spark.createDataFrame([(1, "A"), (2, "A"), (3, "Z")], "seq bigint, name string")
    got = {r.name: (r.status, r.students, r.requests) for r in cr.lookup_classrooms(requests, classrooms, "name").collect()}
    assert got == {"A": ("ok", 0, 2), "Z": ("not_found", None, 1)}
    stamped = cr.with_created_at(classrooms).filter(F.col("created_at").isNull()).count()
    assert stamped == 0
    votes = spark.createDataFrame([(1, None, "t", "s", 5.0), (1, None, "t", "s", 5.0), (2, None, "", "s", 5.0)],
                                  schemas.VOTES)
    vote_log.record_batch(votes, f"{scratch}/log", f"{scratch}/rejected", f"{scratch}/answers")
    vote_log.record_batch(votes, f"{scratch}/log", f"{scratch}/rejected", f"{scratch}/answers-again")
    log = spark.read.parquet(f"{scratch}/log")
    assert log.count() == 1 and log.filter(F.col("ts").isNull()).count() == 0
