"""How many accounts new to a room come back on later days.

A load first keeps which accounts were active in which room on each day (``<table>/active``,
each once), then writes the counts anew from there (``<table>/returning``). So late days
correct earlier rows, neither the order of loads nor a repeated load changes the result, and
the log is never read again. A load that broke off is mended by running it again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livetally.plans import chat, gifts
from livetally.plans.audience import account_records
from livetally.plans.rooms import DAY_MICROS
from livetally.schemas import ACTIVE_DAY, RETENTION
from livetally.session import new_scratch_dir


def active_days(log: DataFrame) -> DataFrame:
    """The UTC days on which each known account chatted or gave in a room: rid, uid, day."""
    day = F.date_from_unix_date(F.floor(F.col("at") / DAY_MICROS).cast("int"))
    return account_records(log).select("rid", "uid", day.alias("day")).distinct()


def returning_accounts(active: DataFrame) -> DataFrame:
    """Accounts by room, first day there, and days from then to another active day (0: the first day itself)."""
    first = F.min("day").over(Window.partitionBy("rid", "uid"))
    return active.withColumn("first_day", first).groupBy("rid", "first_day", F.date_diff("day", "first_day").alias("days_later")).agg(
        F.count("*").alias("accounts"))


def load_retention(log: DataFrame, table: str) -> None:
    """Add the records of ``log`` to the table at path ``table``. Run one load at a time."""
    spark = log.sparkSession
    arrived = new_scratch_dir(spark, "active-arrived")
    active_days(log).write.parquet(arrived)
    new = spark.read.schema(ACTIVE_DAY).parquet(arrived)
    days = [r.day for r in new.select("day").distinct().collect()]
    try:
        known = spark.read.schema(ACTIVE_DAY).parquet(f"{table}/active").where(F.col("day").isin(days))
        new = new.join(known, ACTIVE_DAY.fieldNames(), "left_anti")
    except AnalysisException:
        pass  # the first load
    new.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(f"{table}/active")
    active = spark.read.schema(ACTIVE_DAY).parquet(f"{table}/active")
    returning_accounts(active).write.mode("overwrite").parquet(f"{table}/returning")


def read_retention(spark: SparkSession, table: str) -> DataFrame:
    """The counts at path ``table``: rid, first_day, days_later, accounts."""
    return spark.read.schema(RETENTION).parquet(f"{table}/returning")


AUDIENCE_RETENTION_SQL = f"""WITH m AS ({chat.CHAT_DECODE_SQL}), g AS ({gifts.GIFT_DECODE_SQL}),
active AS (SELECT rid, uid, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM m WHERE uid <> 0
           UNION SELECT rid, uid, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) FROM g WHERE uid <> 0),
firsts AS (SELECT rid, uid, min(day) AS first_day FROM active GROUP BY ALL)
SELECT rid, first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS accounts
FROM active JOIN firsts USING (rid, uid) GROUP BY ALL"""
