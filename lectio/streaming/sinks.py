"""Idempotent micro-batch sinks and readers of their current contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One count covers seqs of a range this wide, which bounds the list kept with it.
SEQS_PER_COUNT = 1_000_000


def batch_folder_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    A replayed batch id overwrites its own folder, so replays leave one copy.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch={batch_id}")
    return write


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What ``batch_folder_writer`` wrote before ``batch_id``: a replayed batch does not see itself."""
    return spark.read.parquet(path).filter(F.col("batch") < batch_id) if batch_id else None


def first_arrivals(batch: DataFrame, logged: DataFrame | None) -> DataFrame:
    """The rows of ``batch`` whose ``seq`` is not in ``logged``, each seq once.

    Both sides meet in one shuffle by ``seq``, so what has arrived stays in files
    and no executor holds it, however long the stream runs.
    """
    arrived = batch.select("seq", F.struct(*batch.columns).alias("_row"), F.lit(False).alias("_logged"))
    if logged is not None:
        arrived = arrived.unionByName(logged.select("seq", F.lit(True).alias("_logged")), allowMissingColumns=True)
    once = arrived.repartition("seq").groupBy("seq").agg(F.any_value("_row").alias("_row"), F.bool_or("_logged").alias("_logged"))
    return once.filter(~F.col("_logged")).select("_row.*")


def _seq_range(batch: DataFrame) -> tuple[int | None, int | None]:
    return tuple(batch.agg(F.min("seq"), F.max("seq")).first())


def log_writer(path: str):
    """A ``foreachBatch`` function appending rows to the log in ``path``, each seq once
    in whatever order and however late its copies arrive."""
    append = batch_folder_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        logged = earlier_batches(batch.sparkSession, path, batch_id)
        if logged is not None:
            logged = logged.filter(F.col("seq").between(*_seq_range(batch)) | F.col("seq").isNull())
        append(first_arrivals(batch, logged), batch_id)
    return write


def count_writer(path: str, counted_path: str, keys: list[str]):
    """A ``foreachBatch`` function adding up the ratings of each micro-batch per ``keys``, each seq once.

    ``counted_path``, below the stream's checkpoint, keeps the counts with the seqs they
    count.  A later batch reads those whose range of seqs meets its own, and leaves copies out.
    ``path`` gets the counts alone; their sum over all batches is current.
    """
    keep, publish = batch_folder_writer(counted_path), batch_folder_writer(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        logged = earlier_batches(spark, counted_path, batch_id)
        if logged is not None:
            low, high = _seq_range(batch)
            meets = (F.col("last_seq") >= low) & (F.col("first_seq") <= high)
            logged = logged.filter(meets | F.col("last_seq").isNull()).select(F.explode_outer("seqs").alias("seq"))
        counts = first_arrivals(batch, logged).groupBy(*keys, F.floor(F.col("seq") / SEQS_PER_COUNT).alias("_span")).agg(
            F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"), F.collect_list("seq").alias("seqs")).drop("_span")
        keep(counts, batch_id)
        publish(spark.read.schema(counts.schema).parquet(f"{counted_path}/batch={batch_id}").select(*keys, "total", "n", "last_seq"), batch_id)
    return write


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
