"""Strict decoding of raw JSON request bodies."""

from __future__ import annotations

from lectio import schemas
from lectio.operators import classrooms as cr
from lectio.operators import ratings as rt

# Made-up request bodies covering well-formed, dirty and broken input.
RATING_BODIES = [
    ('{"id": "1", "rating": 2}', ("1", 2.0, False)),
    ('{"rating": 7.5, "id": "1", "client": "app/2.0"}', ("1", 7.5, False)),
    ('{\n  "id": "1",\n  "rating": 3\n}', ("1", 3.0, False)),
    ('{"id": "1"}', ("1", None, False)),
    ('{"id": null, "rating": null}', (None, None, False)),
    ('{"id": "1", "rating": "7"}', (None, None, True)),
    ('{"id": "1", "rating": true}', (None, None, True)),
    ('{"id": 1, "rating": 2}', (None, None, True)),
    ('{"id": "1", "rating": 2', (None, None, True)),
    ('{"id": "1"} x', (None, None, True)),
    ('{"id": "1"}{"id": "2"}', (None, None, True)),
    ('[{"id": "1"}]', (None, None, True)),
    ('"text"', (None, None, True)),
    ("", (None, None, True)),
    (None, (None, None, True)),
    ('{"id": "\\u00e9", "rating": 1e1}', ("é", 10.0, False)),
    ('{"id": "1", "id": "2", "rating": 3, "rating": 4}', ("2", 4.0, False)),
    ('{"id": "1", "rating": 1e400}', ("1", float("inf"), False)),
    ('{"id": "1", "rating": 2,', (None, None, True)),
    ('{}', (None, None, False)),
    ('  {"id": "1", "rating": 4}  \n', ("1", 4.0, False)),
    ('{"id": "1", "note": "a \\"quoted\\" note ' + "x" * 5000 + '", "rating": 5}', ("1", 5.0, False)),
]


def test_rating_bodies(spark):
    raw = spark.createDataFrame([(i, None, b) for i, (b, _) in enumerate(RATING_BODIES)], schemas.RAW_REQUESTS)
    got = {r.seq: (r.talk_id, r.rating, r.malformed) for r in rt.decode_rating_requests(raw).collect()}
    assert got == {i: exp for i, (_, exp) in enumerate(RATING_BODIES)}


def test_a_number_beyond_all_doubles_is_out_of_range(spark):
    raw = spark.createDataFrame([(1, None, '{"id": "1", "rating": 1e400}')], schemas.RAW_REQUESTS)
    talks = spark.createDataFrame([("1",)], "id string")
    assert rt.validate_rating_requests(rt.decode_rating_requests(raw), talks).first().status == "out_of_range"


def test_redelivered_request_decodes_once(spark):
    raw = spark.createDataFrame([(1, None, '{"id": "1", "rating": 2}')] * 3, schemas.RAW_REQUESTS)
    assert rt.decode_rating_requests(raw).count() == 1


def test_assignment_bodies(spark):
    bodies = [
        '{"class_name": "A", "prof_email": "p@example.org", "subject": "art", "video_id": "1", "date": "2026-01-02"}',
        '{"class_name": "A", "prof_email": "p@example.org", "video_id": "1"}',
        '{"class_name": "A", "prof_email": "p@example.org", "video_id": "1", "date": null}',
        '{"class_name": "A", "prof_email": "p@example.org", "video_id": 1}',
        '{"class_name": "Caf\\u00e9", "prof_email": "p@example.org", "video_id": "1", "date": ""}',
        '{"class_name": "A"',
    ]
    raw = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)], schemas.RAW_REQUESTS)
    got = {r.seq: (r.class_name, r.date, r.date_absent, r.malformed)
           for r in cr.decode_assignment_requests(raw).collect()}
    assert got == {0: ("A", "2026-01-02", False, False), 1: ("A", None, True, False),
                   2: ("A", None, False, False), 3: (None, None, None, True),
                   4: ("Café", "", False, False), 5: (None, None, None, True)}
    classrooms = spark.createDataFrame([("c1", "A", None, None, None, None)], schemas.CLASSROOMS)
    dates = {r.seq: (r.date, r.status) for r in
             cr.validate_assignments(cr.decode_assignment_requests(raw), classrooms).collect()}
    assert dates[1] == ("2026-01-06", "ok") and dates[2] == (None, "ok") and dates[4] == ("", "not_found")
