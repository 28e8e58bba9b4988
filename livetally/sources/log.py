"""Reading the partitioned message log, as a batch table or as a stream.

A log record is identified by (topic, partition, offset). Archives of the log are
at-least-once, so the same record may be stored more than once as identical rows;
``distinct_records`` keeps each once. Offline, an archive is a Parquet table with the
envelope columns; live, the same columns come from a Kafka source.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.schemas import ENVELOPE, ENVELOPE_COLUMNS

RECORD_KEY = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """An archived log table (Parquet, envelope columns) as a batch DataFrame."""
    return spark.read.schema(ENVELOPE).parquet(path)


def read_log_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None,
                    file_glob: str | None = None) -> DataFrame:
    """An archived log folder as a stream: every new Parquet file is new log traffic.

    ``file_glob`` picks the log when the folder holds other tables too. It matches single files
    and tables stored as a folder of files.
    """
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{path.rstrip('/')}/{file_glob}" if file_glob else path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], *,
                      starting_offsets: str = "earliest", extra_options: dict[str, str] | None = None
                      ) -> DataFrame:
    """The live log from Kafka, subscribed to ``topics``, earliest offsets by default.

    Needs the spark-sql-kafka connector on the class path; the columns equal ``read_log``'s.
    ``starting_offsets`` may also be the JSON form that ``start_offsets_json`` builds.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def start_offsets_json(start_offsets: DataFrame, max_partitions: int = 100_000) -> str:
    """Kafka ``startingOffsets`` JSON from a (topic, partition, offset) table.

    The table has one row per log partition, so it is small by construction; its size
    is still checked before it is brought to the driver.
    """
    rows = start_offsets.select("topic", "partition", "offset").distinct().limit(max_partitions + 1).collect()
    if len(rows) > max_partitions:
        raise ValueError(f"more than {max_partitions} start offsets")
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["offset"])
    return json.dumps(spec, sort_keys=True)


def on_topics(log: DataFrame, topics: str | Sequence[str]) -> DataFrame:
    """Keep the records of the given topic or topics; the filter reaches the Parquet scan."""
    if isinstance(topics, str):
        return log.where(F.col("topic") == topics)
    return log.where(F.col("topic").isin(list(topics)))


def distinct_records(log: DataFrame, *columns: str) -> DataFrame:
    """Each (topic, partition, offset) once, keeping ``columns`` (default: all).

    Copies of a record are identical rows, and every kept column is a function of the
    row, so a ``distinct`` over the key plus the kept columns equals a dedup on the key.
    It plans as a hash aggregate (no sort, unlike ``dropDuplicates`` with text columns),
    partial on the map side, so copies inside one input split never cross the network;
    projecting first keeps the shuffle narrow: only the named columns travel.
    """
    cols = list(columns) if columns else list(log.columns)
    keep = list(dict.fromkeys([c for c in RECORD_KEY if c in log.columns] + cols))
    return log.select(*keep).distinct().select(*cols)


def key_text(col: str = "key") -> Column:
    """The record key as UTF-8 text, exactly as stored (no trimming); null stays null."""
    return F.col(col).cast("string")


def value_text(col: str = "value") -> Column:
    """The payload as UTF-8 text; null stays null."""
    return F.col(col).cast("string")
