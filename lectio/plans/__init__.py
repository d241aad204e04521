"""Named end-to-end queries over a folder of input tables.

Each query is a function ``(spark, tables_dir, **parameters) -> DataFrame``
that reads the tables it needs from ``tables_dir`` and returns its result
lazily; the ``jobs`` module runs them as batch jobs that write their output.
"""
