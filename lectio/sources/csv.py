"""The three header-CSV dialects of the raw talk exports.

* ``quoted``: a double quote doubles inside quoted fields (talk list).
* ``quoted_multiline``: as ``quoted``, and quoted fields may span lines (details).
* ``plain``: backslash escapes (images, tags, related links).

Columns are bound by header name, never by position, so exports with extra or
reordered columns still read correctly; every declared column is a string.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DIALECTS = {
    "quoted": {"quote": '"', "escape": '"', "multiLine": "false"},
    "quoted_multiline": {"quote": '"', "escape": '"', "multiLine": "true"},
    "plain": {"quote": '"', "escape": "\\", "multiLine": "false"},
}

# Which dialect each raw export uses.
TABLE_DIALECTS = {
    "talks": "quoted",
    "details": "quoted_multiline",
    "images": "plain",
    "tags": "plain",
    "related": "plain",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files below ``path`` in groups that share a header line."""
    lines = spark.read.text(path).where("value <> ''").select(
        "value", F.monotonically_increasing_id().alias("at"), F.col("_metadata.file_path").alias("file"))
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    return [r.files for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect()]


def read_csv(spark: SparkSession, path: str, schema: T.StructType, dialect: str) -> DataFrame:
    """Read header CSV files at ``path`` and project the declared string columns by name.

    Every file's own header counts, so files may order their columns differently
    or have more of them.  A declared column missing from a header comes back null.
    """
    reader = spark.read.options(header="true", inferSchema="false", **DIALECTS[dialect])
    parts = []
    for files in _files_by_header(spark, path):
        raw = reader.csv(files)
        present = set(raw.columns)
        parts.append(raw.select([
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str, dialect: str, mode: str = "overwrite") -> None:
    """Write ``df`` as header CSV in the given dialect, keeping surrounding blanks."""
    opts = {k: v for k, v in DIALECTS[dialect].items() if k != "multiLine"}
    (df.write.mode(mode)
       .options(header="true", ignoreLeadingWhiteSpace="false",
                ignoreTrailingWhiteSpace="false", **opts)
       .csv(path))


def _normalised(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null and empty text compare equal in a round trip."""
    return df.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns])


def round_trip_report(name: str, source: DataFrame, read_back: DataFrame) -> DataFrame:
    """One row: ``table``, records read, and source rows lacking an identical read row
    (a multiset difference, computed as one distributed ``exceptAll``)."""
    cols = source.columns
    missing = _normalised(source, cols).exceptAll(_normalised(read_back, cols))
    rows = read_back.select(F.count(F.lit(1))).scalar()
    mismatched = missing.select(F.count(F.lit(1))).scalar()
    spark = source.sparkSession
    return spark.range(1).select(F.lit(name).alias("table"), rows.alias("rows"), mismatched.alias("mismatched"))


def ingest_csv_tables(spark: SparkSession, csv_dir: str, output: str | None = None,
                      reference_dir: str | None = None,
                      tables: dict[str, str] | None = None) -> DataFrame:
    """Read each raw export folder ``csv_dir/<table>`` with its dialect and declared
    string schema, write it as Parquet under ``output`` when given, and report
    the rows read and, against ``reference_dir`` tables, the rows that differ."""
    from lectio.schemas import TABLE_SCHEMAS
    from lectio.sources.tables import read_table

    reports = []
    for name, dialect in (tables or TABLE_DIALECTS).items():
        read_back = read_csv(spark, f"{csv_dir.rstrip('/')}/{name}", TABLE_SCHEMAS[name], dialect)
        if output:
            read_back.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{name}.parquet")
            read_back = spark.read.parquet(f"{output.rstrip('/')}/{name}.parquet")
        if reference_dir:
            reports.append(round_trip_report(name, read_table(spark, reference_dir, name), read_back))
        else:
            reports.append(spark.range(1).select(
                F.lit(name).alias("table"), read_back.select(F.count(F.lit(1))).scalar().alias("rows"),
                F.lit(None).cast("bigint").alias("mismatched")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
