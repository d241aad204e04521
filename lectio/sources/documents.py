"""Nested documents: schema-declared reads, JSON rendering and full-snapshot writes."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_documents(spark: SparkSession, path: str, schema: T.StructType,
                   fmt: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Read stored documents with a declared schema; absent fields become null."""
    return spark.read.schema(schema).format(fmt).options(**(options or {})).load(path)


def _plain_path(path: str) -> str:
    """One spelling for a path: no ``file:`` scheme, doubled or trailing slashes, or dots."""
    return posixpath.normpath(path.removeprefix("file:")).replace("//", "/") + "/"


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet",
                   options: dict[str, str] | None = None, source_paths: tuple[str, ...] = ()) -> None:
    """Write ``df`` as a complete snapshot at ``path``; a rerun replaces it.

    Refuses to overwrite a path the same plan reads (``source_paths``), or a folder
    above or below it: updates always go to a new snapshot.
    """
    target, sources = _plain_path(path), [_plain_path(p) for p in source_paths]
    if any(target.startswith(p) or p.startswith(target) for p in sources):
        raise ValueError(f"refusing to overwrite the snapshot being read: {path}")
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)


def json_documents(df: DataFrame, key: str = "_id", doc: str = "doc") -> DataFrame:
    """One JSON text per row holding every column, nulls written explicitly."""
    return df.select(
        F.col(key),
        F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                  {"ignoreNullFields": "false"}).alias(doc),
    )


def write_json_lines(docs: DataFrame, path: str, column: str = "doc") -> None:
    """Write one JSON document per line (the text column ``column``) to a folder."""
    docs.select(column).write.mode("overwrite").text(path)
