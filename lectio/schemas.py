"""Declared schemas of the input tables and of the documents the engine writes."""

from pyspark.sql import types as T

S = T.StringType()

TALKS = T.StructType([T.StructField(c, S) for c in ("id", "slug", "speakers", "title", "url")])
DETAILS = T.StructType([T.StructField(c, S) for c in ("id", "description", "duration", "publishedAt")])
IMAGES = T.StructType([T.StructField(c, S) for c in ("id", "url")])
TAGS = T.StructType([T.StructField(c, S) for c in ("id", "tag")])
RELATED = T.StructType([T.StructField(c, S) for c in ("id", "slug")])
TAXONOMY = T.StructType([
    T.StructField("subject_ord", T.IntegerType()),
    T.StructField("subject", S),
    T.StructField("tag", S),
])
VOTES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("talk_id", S),
    T.StructField("student_id", S),
    T.StructField("rating", T.DoubleType()),
])
RAW_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", S),
])
ASSIGNMENT = T.StructType([T.StructField(c, S) for c in ("prof_email", "subject", "video_id", "date")])
CLASSROOMS = T.StructType([
    T.StructField("classroom_id", S),
    T.StructField("name", S),
    T.StructField("students", T.ArrayType(S)),
    T.StructField("assignments", T.ArrayType(ASSIGNMENT)),
    T.StructField("assigned_talks", T.ArrayType(S)),
    T.StructField("created_at", T.TimestampType()),
])
CLASSROOM_TALK_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("classroom_id", S),
    T.StructField("talk_id", S),
])
SEARCH_QUERIES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("query", S),
])

CARD = T.StructType([T.StructField(c, S) for c in ("id", "title", "slug", "url", "speaker", "image_url")])

CATALOG = T.StructType([
    T.StructField("_id", S), T.StructField("slug", S), T.StructField("speakers", S),
    T.StructField("title", S), T.StructField("url", S), T.StructField("description", S),
    T.StructField("duration", S), T.StructField("publishedAt", S),
    T.StructField("main_image_url", S), T.StructField("tags", T.ArrayType(S)),
    T.StructField("subjects", T.ArrayType(S)),
    T.StructField("related_videos_data", T.ArrayType(CARD)),
])

RATED_CATALOG = T.StructType(
    CATALOG.fields[:11]
    + [T.StructField("avg_rating", T.DoubleType()), T.StructField("num_votes", T.LongType())]
    + CATALOG.fields[11:]
)

STUDENT_ACCOUNTS = T.StructType([T.StructField(c, S) for c in ("student_id", "email")])

TABLE_SCHEMAS = {
    "talks": TALKS,
    "details": DETAILS,
    "images": IMAGES,
    "tags": TAGS,
    "related": RELATED,
    "taxonomy": TAXONOMY,
    "votes": VOTES,
    "rating_requests": RAW_REQUESTS,
    "assignment_requests": RAW_REQUESTS,
    "classrooms": CLASSROOMS,
    "classroom_talk_requests": CLASSROOM_TALK_REQUESTS,
    "search_queries": SEARCH_QUERIES,
    "student_accounts": STUDENT_ACCOUNTS,
}
