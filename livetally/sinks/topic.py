"""Publishing keyed messages to a topic: Kafka when available, a log folder offline.

Offline, a topic is a folder of appended log records with the envelope columns. Each
message goes to partition ``hash(key) mod partitions`` and takes the next offsets of
that partition, as a broker would assign them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livetally.plans.records import read_records
from livetally.schemas import ENVELOPE_COLUMNS


def as_messages(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Columns ``key`` and ``value`` as UTF-8 bytes."""
    return df.select(F.col(key_col).cast("string").cast("binary").alias("key"),
                     F.col(value_col).cast("string").cast("binary").alias("value"))


def publish_kafka(messages: DataFrame, bootstrap_servers: str, topic: str,
                  extra_options: dict[str, str] | None = None) -> None:
    """Send (key, value) rows to a Kafka topic, acknowledged by all in-sync replicas."""
    writer = (messages.write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic).option("kafka.acks", "all"))
    for k, v in (extra_options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_folder(spark: SparkSession, messages: DataFrame, folder: str, topic: str,
                   partitions: int = 1) -> None:
    """Append (key, value) rows as records of ``topic`` to a log folder.

    Offsets continue each partition's greatest stored offset; a partition is numbered in
    one task, as a broker appends to one partition sequentially.
    """
    part = F.pmod(F.hash("key"), F.lit(partitions)).cast("int")
    sent = messages.select("key", "value", part.alias("partition"),
                           F.current_timestamp().alias("timestamp"),
                           F.monotonically_increasing_id().alias("seq"))
    stored = read_records(spark, folder)
    if stored is not None:
        base = (stored.where(F.col("topic") == topic).groupBy("partition")
                .agg((F.max("offset") + 1).alias("base")))
        sent = sent.join(base, "partition", "left")
    else:
        sent = sent.withColumn("base", F.lit(None).cast("long"))
    order = Window.partitionBy("partition").orderBy("seq")
    records = sent.select(
        "key", "value", F.lit(topic).alias("topic"), "partition",
        (F.coalesce("base", F.lit(0)) + F.row_number().over(order) - 1).alias("offset"), "timestamp")
    records.select(*ENVELOPE_COLUMNS).write.mode("append").partitionBy("topic").parquet(folder)
