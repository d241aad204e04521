"""Readers and writers: Parquet table folders, the three CSV export dialects,
and nested documents as JSON lines or Parquet snapshots."""
