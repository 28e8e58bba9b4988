"""Shared ways to read documents and to find a document's row again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in rows of a few numbers each, that is sent whole to every executor.
MAX_BROADCAST_ROWS = 100_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A number that stands for a row: equal only for repeats of the same id and text.

    Never null, so rows without an id can be joined too. Two different rows share it with
    a chance of one in 2**64.
    """
    return F.xxhash64(F.col(doc_id), F.col(text), F.col(text).isNull())


def packed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``row``, the whole row as one struct.

    Names of further columns in ``docs`` then can't clash with those of an operator.
    """
    return docs.select(row_key(doc_id, text).alias("key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def small_enough(side: DataFrame, rows: int | None = None) -> DataFrame:
    """``side`` marked for broadcast if it holds at most ``rows`` rows, else as it is."""
    limit = MAX_BROADCAST_ROWS if rows is None else rows
    return F.broadcast(side) if side.limit(limit + 1).count() <= limit else side


def written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` and read back, which cuts its lineage for good."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
