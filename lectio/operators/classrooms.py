"""Classrooms: assignment requests, assigned-talk lists and the views students
and teachers read.

Classes are documents with an ordered ``assignments`` history and a
duplicate-free ``assigned_talks`` list.  Updates never edit a snapshot in
place: they compute the new documents, which callers write to a new path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectio.functions import labels as L
from lectio.functions.requests import field, parse_objects, string_field
from lectio.functions.text import is_blank, trim_unicode
from lectio.operators.common import dedupe_by, join_spread, talk_ids
from lectio.operators.segments import DEFAULT_SPAN, ordered_collect, running_totals

ASSIGNMENT_KEYS = ("class_name", "prof_email", "subject", "video_id", "date")
CLASSROOM_COLUMNS = ("classroom_id", "name", "students", "assignments", "assigned_talks", "created_at")
def empty_ids():
    return F.array().cast("array<string>")
def empty_entries():
    return F.array().cast("array<struct<prof_email:string,subject:string,video_id:string,date:string>>")


def entry_video_ids(assignments: Column) -> Column:
    """Video ids of the entries in array order; null and empty ids dropped; ``[]`` for null."""
    ids = F.transform(F.coalesce(assignments, empty_entries()), lambda a: a["video_id"])
    return F.filter(ids, lambda x: x.isNotNull() & (x != ""))


def count_assigned(classrooms: DataFrame) -> DataFrame:
    return classrooms.select("classroom_id", "name",
                             F.size(F.array_distinct(entry_video_ids(F.col("assignments")))).alias("assigned_videos"))


def classroom_video_ids(classrooms: DataFrame) -> DataFrame:
    return classrooms.select("classroom_id", "name", entry_video_ids(F.col("assignments")).alias("video_ids"))


def assignment_entries(classrooms: DataFrame) -> DataFrame:
    """One row per assignment entry with its 0-based array position."""
    return classrooms.select("classroom_id", F.posexplode("assignments").alias("pos", "e")).select(
        "classroom_id", F.col("pos").cast("int").alias("pos"), "e.prof_email", "e.subject", "e.video_id", "e.date")


def latest_assignments(classrooms: DataFrame) -> DataFrame:
    """Per class and video, the details of its last entry and the position of its first."""
    entries = assignment_entries(classrooms).filter(~is_blank(F.col("video_id")))
    agg = entries.groupBy("classroom_id", "video_id").agg(
        F.min("pos").alias("first_pos"),
        F.max_by(F.struct("prof_email", "subject", "date"), F.col("pos")).alias("last"))
    return agg.select("classroom_id", "video_id", F.col("first_pos").cast("int"),
                      F.coalesce(F.col("last.prof_email"), F.lit(L.UNKNOWN_TEACHER)).alias("prof_email"),
                      F.col("last.subject").alias("subject"),
                      F.coalesce(F.col("last.date"), F.lit("")).alias("date"))


def classroom_subject_mix(classrooms: DataFrame) -> DataFrame:
    entries = assignment_entries(classrooms).filter(~is_blank(F.col("video_id")))
    return entries.groupBy("classroom_id", "subject").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("video_id").alias("videos"))


def professor_activity(classrooms: DataFrame) -> DataFrame:
    entries = assignment_entries(classrooms).filter(F.col("prof_email").isNotNull())
    return entries.groupBy("prof_email").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("classroom_id").alias("classes"),
        F.count_distinct(F.when(~is_blank(F.col("video_id")), F.col("video_id"))).alias("videos"),
        F.max(F.when(~is_blank(F.col("date")), F.col("date"))).alias("last_date"))


def unknown_assigned_videos(classrooms: DataFrame, talks: DataFrame) -> DataFrame:
    """Assigned video ids (history entries or assigned list) that are no talk id."""
    from_entries = assignment_entries(classrooms).select(
        "classroom_id", "video_id", F.lit(1).alias("_in_a"), F.lit(False).alias("_in_t"))
    from_list = classrooms.select("classroom_id", F.explode(F.array_distinct("assigned_talks")).alias("video_id")
                                  ).select("classroom_id", "video_id", F.lit(0).alias("_in_a"),
                                           F.lit(True).alias("_in_t"))
    both = from_entries.unionByName(from_list).filter(~is_blank(F.col("video_id")))
    unknown = both.join(talk_ids(talks, "video_id"), "video_id", "left_anti")
    return unknown.groupBy("classroom_id", "video_id").agg(
        F.sum("_in_a").cast("bigint").alias("in_assignments"), F.max("_in_t").alias("in_assigned_talks"))


def given_talks(classrooms: DataFrame) -> DataFrame:
    """Distinct ``(classroom_id, talk_id)`` of the assignment history and the assigned list together."""
    both = F.concat(entry_video_ids(F.col("assignments")), F.coalesce("assigned_talks", empty_ids()))
    return (classrooms.select("classroom_id", F.explode(F.array_distinct(both)).alias("talk_id"))
            .filter(F.col("talk_id") != "").distinct())


def watch_progress(classrooms: DataFrame, votes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per class and given talk, the class's students and how many of them voted the talk.

    ``votes``: accepted ``(student_id, talk_id)``; ``accounts``: ``(student_id,
    email)``.  A student is an email; any of its accounts may have voted.
    """
    members = (classrooms.select("classroom_id", F.explode(F.array_distinct("students")).alias("email"))
               .filter(F.col("email") != "").distinct())
    sizes = members.groupBy("classroom_id").agg(F.count(F.lit(1)).alias("students"))
    given = given_talks(classrooms)
    voted = votes.select("student_id", "talk_id").distinct().join(accounts.select("student_id", "email").distinct(), "student_id")
    # Votes meet their voters' classes, never all members times all given talks.
    voters = (voted.select("email", "talk_id").distinct().join(members, "email").groupBy("classroom_id", "talk_id")
              .agg(F.count(F.lit(1)).alias("voters")))
    return given.join(voters, ["classroom_id", "talk_id"], "left").join(sizes, "classroom_id", "left").select(
        "classroom_id", "talk_id", F.coalesce("students", F.lit(0)).alias("students"),
        F.coalesce("voters", F.lit(0)).alias("voters"))


def replace_classrooms(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Drop every current class whose name an incoming class carries, then add the incoming ones."""
    names = incoming.select("name").filter(F.col("name").isNotNull()).distinct()
    kept = current.join(names, "name", "left_anti")
    return kept.select(*CLASSROOM_COLUMNS).unionByName(incoming.select(*CLASSROOM_COLUMNS))


# --- assignment requests -----------------------------------------------------------

def decode_assignment_requests(raw: DataFrame) -> DataFrame:
    """Typed assignment requests, one row per seq, telling an absent date from a null one.

    Decoding precedes the removal of redelivered copies, so that shuffle moves
    typed fields rather than raw bodies.
    """
    return decode_assignment_requests_stream(raw).distinct()


def decode_assignment_requests_stream(raw: DataFrame) -> DataFrame:
    """Row-wise decoding that keeps redelivered copies (usable on a stream)."""
    kinds = parse_objects(raw, ["seq", "received_at"], keys=ASSIGNMENT_KEYS)
    bad_field = F.lit(False)
    for k in ASSIGNMENT_KEYS:
        bad_field = bad_field | ~F.col(f"_k_{k}").isin("absent", "null", "string")
    malformed = F.col("_v").isNull() | bad_field
    return kinds.select(
        "seq", "received_at",
        *[F.when(~malformed, string_field(F.col("_v"), k)).alias(k) for k in ASSIGNMENT_KEYS],
        F.when(~malformed, field(F.col("_v"), "date").isNull()).alias("date_absent"),
        malformed.alias("malformed"))


def class_ids_by_name(classrooms: DataFrame) -> DataFrame:
    """A repeated class name resolves to its least classroom id."""
    return classrooms.filter(F.col("name").isNotNull()).groupBy("name").agg(
        F.min("classroom_id").alias("_class_id"))


def validate_assignments(decoded: DataFrame, classrooms: DataFrame,
                         default_date: str = L.DEFAULT_ASSIGNMENT_DATE) -> DataFrame:
    """One outcome per request; email, subject and date are trimmed of Unicode White_Space."""
    d = decoded.select(
        "seq", "class_name", trim_unicode(F.col("prof_email")).alias("prof_email"),
        trim_unicode(F.col("subject")).alias("subject"), "video_id",
        F.when(F.col("date_absent"), F.lit(default_date)).otherwise(trim_unicode(F.col("date"))).alias("date"),
        "malformed")
    names = class_ids_by_name(classrooms).withColumnRenamed("name", "class_name")
    j = join_spread(d, names, "class_name", by="seq", how="left")
    status = (F.when(F.col("malformed"), L.MALFORMED)
              .when(is_blank(F.col("class_name")) | is_blank(F.col("video_id")) | is_blank(F.col("prof_email")),
                    L.MISSING_FIELD)
              .when(F.col("_class_id").isNull(), L.NOT_FOUND)
              .otherwise(L.OK))
    return j.select("seq", "class_name", "prof_email", "subject", "video_id", "date",
                    F.when(status == L.OK, F.col("_class_id")).alias("classroom_id"), status.alias("status"))


def append_assignments(classrooms: DataFrame, validated: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Classes with their accepted requests appended to ``assignments`` in seq order."""
    ok = validated.filter(F.col("status") == L.OK)
    entry = F.struct("prof_email", "subject", "video_id", "date")
    added = ordered_collect(ok, ["classroom_id"], "seq", entry, span, name="_new")
    j = classrooms.join(added, "classroom_id", "left")
    merged = F.when(F.col("_new").isNull(), F.col("assignments")).otherwise(
        F.concat(F.coalesce(F.col("assignments"), empty_entries()), F.col("_new")))
    return j.select(*[merged.alias(c) if c == "assignments" else F.col(c) for c in CLASSROOM_COLUMNS])


def assignment_outcomes(classrooms: DataFrame, validated: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Status, class and, for accepted requests, the 0-based position of the new entry."""
    ok = validated.filter(F.col("status") == L.OK).select("seq", "classroom_id")
    ranked = running_totals(ok, ["classroom_id"], "seq", {}, span)
    sizes = classrooms.select("classroom_id", F.coalesce(F.size("assignments"), F.lit(0)).alias("_size"))
    accepted = ranked.join(sizes, "classroom_id", "left").select(
        "seq", F.lit(L.OK).alias("status"), "classroom_id",
        (F.coalesce(F.col("_size"), F.lit(0)) + F.col("_n") - 1).cast("int").alias("entry_index"))
    other = validated.filter(F.col("status") != L.OK).select(
        "seq", "status", "classroom_id", F.lit(None).cast("int").alias("entry_index"))
    return accepted.unionByName(other)


# --- adding talks to a class's assigned list --------------------------------------

def classroom_talk_outcomes(requests: DataFrame, classrooms: DataFrame) -> DataFrame:
    """Per distinct seq: not_found, missing_field or ok, and whether an ok request added the talk."""
    d = dedupe_by(requests).select("seq", "classroom_id", "talk_id")
    j = join_spread(d, classrooms.select("classroom_id", F.lit(True).alias("_known")), "classroom_id", by="seq", how="left")
    status = (F.when(F.col("_known").isNull(), L.NOT_FOUND)
              .when(is_blank(F.col("talk_id")), L.MISSING_FIELD).otherwise(L.OK))
    checked = j.select("seq", "classroom_id", "talk_id", status.alias("status"))
    existing = classrooms.select("classroom_id", F.explode(F.array_distinct("assigned_talks")).alias("talk_id"))
    firsts = (checked.filter(F.col("status") == L.OK).groupBy("classroom_id", "talk_id")
              .agg(F.min("seq").alias("_first_seq"))
              .join(existing, ["classroom_id", "talk_id"], "left_anti"))
    out = checked.join(firsts, ["classroom_id", "talk_id"], "left")
    added = F.when(F.col("status") == L.OK, F.col("seq").eqNullSafe(F.col("_first_seq")))
    return out.select("seq", "classroom_id", "talk_id", "status", added.alias("added"))


def add_assigned_talks(classrooms: DataFrame, outcomes: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Assigned lists extended by newly added talks in order of their first ok request."""
    new = outcomes.filter(F.col("added"))
    appended = ordered_collect(new, ["classroom_id"], "seq", F.col("talk_id"), span, name="_new")
    j = classrooms.join(appended, "classroom_id", "left")
    merged = F.concat(F.coalesce(F.col("assigned_talks"), empty_ids()), F.coalesce(F.col("_new"), empty_ids()))
    return j.select("classroom_id", "name", merged.alias("assigned_talks"),
                    F.coalesce(F.size("_new"), F.lit(0)).alias("talks_added"))


def lookup_classrooms(requests: DataFrame, classrooms: DataFrame, by: str = "classroom_id") -> DataFrame:
    """Status per requested class key (``by`` = ``classroom_id`` or ``name``), with
    the class's name, student count and the number of distinct requests.

    Looking up by name resolves a repeated name to its least classroom id.
    """
    keys = requests.groupBy(by).agg(F.count_distinct("seq").alias("requests"))
    if by == "name":
        classrooms = classrooms.join(class_ids_by_name(classrooms).withColumnRenamed("_class_id", "classroom_id"),
                                     ["name", "classroom_id"], "left_semi")
    info = classrooms.select(F.col(by).alias("_key"), F.col("name").alias("_name"),
                             F.coalesce(F.size("students"), F.lit(0)).alias("_students"), F.lit(True).alias("_ok"))
    j = keys.join(info, keys[by] == info["_key"], "left")
    ok = F.col("_ok").isNotNull()
    return j.select(by, F.when(ok, L.OK).otherwise(L.NOT_FOUND).alias("status"),
                    F.when(ok, F.col("_name")).alias("name"), F.when(ok, F.col("_students")).alias("students"),
                    "requests")


def with_created_at(classrooms: DataFrame) -> DataFrame:
    """Classroom documents with a missing creation time stamped with the load time."""
    return classrooms.withColumn("created_at", F.coalesce(F.col("created_at"), F.current_timestamp()))
