"""Comparing a query's rows with independently written DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("talks", "details", "images", "tags", "related", "taxonomy", "votes", "rating_requests",
          "classrooms", "assignment_requests", "classroom_talk_requests", "search_queries", "student_accounts")

SQL_DIR = Path(__file__).resolve().parent.parent / "lectio" / "plans" / "sql"


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value, digits: int = 9):
    """A hashable, engine-neutral form: structs and lists become tuples, timestamps
    naive UTC, floats rounded to ``digits`` places (exact results stay exact)."""
    if value is None:
        return None
    if isinstance(value, dict):
        return tuple(normalise(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, tables_dir: str, digits: int = 9) -> dict:
    """Multiset comparison; returns counts and a few differing rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    s = Counter(tuple(normalise(v, digits) for v in r) for r in s_rows)
    d = Counter(tuple(normalise(v, digits) for v in r) for r in d_rows)
    only_spark, only_sql = s - d, d - s
    return {"columns_match": [c.lower() for c in s_cols] == [c.lower() for c in d_cols],
            "spark_columns": s_cols, "sql_columns": d_cols,
            "spark_rows": sum(s.values()), "sql_rows": sum(d.values()),
            "only_spark": list(only_spark.elements())[:3], "only_sql": list(only_sql.elements())[:3],
            "equal": not only_spark and not only_sql}
