"""Readers for the application's stored tables, each a Parquet dataset in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally.schemas import (ENVELOPE, GIFT_DICTIONARY, SCHOOL, SEGMENT_WORDS, START_OFFSETS, STATION_RAW, USER,
                               USER_LINES)
from livetally.sources.log import read_log

LOG_TABLE = "topic_log"

_SCHEMAS = {
    "schools": SCHOOL,
    "site_users": USER,
    "station_log": STATION_RAW,
    "replay_offsets": START_OFFSETS,
    "gift_dictionary": GIFT_DICTIONARY,
    "segment_words": SEGMENT_WORDS,
    "user_lines": USER_LINES,
    LOG_TABLE: ENVELOPE,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, with its declared schema when there is one."""
    if name == LOG_TABLE:
        return read_log(spark, table_path(folder, name))
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
