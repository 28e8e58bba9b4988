"""Idempotent micro-batch outputs for ``foreachBatch``.

``foreachBatch`` is at-least-once: after a failure Spark replays the last micro-batch
with the same id. Every writer here is keyed by that id, so a replay rewrites exactly
what the first attempt wrote and nothing is counted twice.

* Appended outputs write ``<path>/batch_id=<id>/``; the table is all batch folders.
* Current-value outputs alternate between two slots, ``slot=0`` and ``slot=1``, each
  tagged with its batch id; readers take the newest. Writing batch b never touches the
  slot holding batch b-1, so a crash mid-write leaves the previous value readable.
* Counts that only grow are stored as the changes of each micro-batch; the current count
  is the largest one stored, so rows that didn't change are not written again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Micro-batches of changed counts kept before they are merged into one table.
MERGE_EVERY = 60


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """All appended batches with ``schema``'s columns (empty before the first batch)."""
    try:
        return spark.read.parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_current(df: DataFrame, path: str, batch_id: int) -> None:
    """Store ``df`` as the current value at batch ``batch_id``."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")) \
        .write.mode("overwrite").parquet(f"{path}/slot={batch_id % 2}")


def read_slot(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The value written by batch ``batch_id`` (without its batch_id column)."""
    return spark.read.parquet(f"{path}/slot={batch_id % 2}").drop("batch_id")


def write_partitions(df: DataFrame, path: str, column: str) -> None:
    """Overwrite only the partitions of ``path`` (by ``column``) that ``df`` has rows for.

    Partitions without rows keep their earlier content; each write stages its files in a
    folder of its own, so queries writing different partitions do not collide.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_current(spark: SparkSession, path: str, before: int | None = None, schema: StructType | None = None) -> DataFrame | None:
    """The newest stored value, with its batch_id; None if there is none.

    With ``before`` (a batch about to write), only the other slot is read, so the value
    of batch ``before - 1`` is returned and the slot being rewritten is never scanned.
    ``schema`` includes the batch_id.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        if before is not None:
            df = reader.parquet(f"{path}/slot={(before - 1) % 2}")
            return df.where(F.col("batch_id") < before)
        df = reader.parquet(path)
    except AnalysisException:
        return None
    newest = df.agg(F.max("batch_id").alias("newest"))
    return df.join(F.broadcast(newest), F.col("batch_id") == F.col("newest")).drop("newest", "slot")


def write_changed_counts(changed: DataFrame, path: str, batch_id: int) -> None:
    """Store the counts that micro-batch ``batch_id`` raised: key columns and ``n``.

    Each of the last ``MERGE_EVERY`` batches has its own folder. The last of them merges all
    counts into one of two base folders in turn, before the next ones overwrite the changes.
    """
    changed.write.mode("overwrite").parquet(f"{path}/part=changes-{batch_id % MERGE_EVERY}")
    merges, place = divmod(batch_id, MERGE_EVERY)
    if place == MERGE_EVERY - 1:
        base = f"base-{merges % 2}"
        stored = changed.sparkSession.read.parquet(path).where(F.col("part") != base)
        _largest_counts(stored).write.mode("overwrite").parquet(f"{path}/part={base}")


def read_counts(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The current counts of a table kept by ``write_changed_counts``.

    With its ``schema`` (keys, ``n`` and ``part``) no file is opened just to find that out.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    return _largest_counts(reader.parquet(path))


def _largest_counts(stored: DataFrame) -> DataFrame:
    keys = [c for c in stored.columns if c not in ("n", "part")]
    return stored.groupBy(*keys).agg(F.max("n").alias("n"))
