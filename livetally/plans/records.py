"""The record table: each log record exactly once, kept by insert-only merges.

The table is a Parquet folder partitioned by topic and sorted by (partition, offset)
inside each file, so a merge reads back only the row groups whose offset statistics overlap
the range of offsets being merged: one range, however many log partitions there are. Without a lakehouse MERGE, an insert-only merge is an anti-join
against the target followed by an append; Spark's commit protocol makes each append
all-or-nothing, and a repeated merge finds every key present and appends nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.schemas import ENVELOPE, ENVELOPE_COLUMNS
from livetally.sources.log import RECORD_KEY, distinct_records


def read_records(spark: SparkSession, path: str) -> DataFrame | None:
    """The record table at ``path`` with the envelope columns, or None if there is none yet."""
    try:
        df = spark.read.schema(ENVELOPE).parquet(path)
    except AnalysisException:
        return None
    return df.select(*ENVELOPE_COLUMNS)


def merge_records(spark: SparkSession, source: DataFrame, target_path: str) -> None:
    """Insert the records of ``source`` whose (topic, partition, offset) the target lacks.

    Repeated rows in ``source`` insert once. Merging the same input again changes nothing;
    merging in parts gives the same table as merging at once.
    """
    new = distinct_records(source.select(*ENVELOPE_COLUMNS))
    existing = read_records(spark, target_path)
    if existing is not None:
        # the input is read once: kept (memory, then disk) for its offset range and the insert
        new = new.persist(StorageLevel.MEMORY_AND_DISK)
        low, high = new.agg(F.min("offset"), F.max("offset")).first()
        if low is None:
            new.unpersist()
            return
        existing = existing.where(F.col("offset").between(low, high))
        inserts = new.join(existing.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    else:
        inserts = new
    (inserts.sortWithinPartitions("topic", "partition", "offset")
     .write.mode("append").partitionBy("topic").parquet(target_path))
    new.unpersist()


LOG_RECORD_MERGE_SQL = """SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM topic_log"""
