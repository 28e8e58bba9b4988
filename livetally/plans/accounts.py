"""The nicknames of every account over time.

Boards count by nickname, and accounts rename themselves; this table tells who was who.
A load keeps the records that show a name (``<table>/seen``, each once) and writes anew the
history of all accounts in the buckets it touches (``<table>/history``). So late records
correct earlier rows, and neither the order of loads nor a repeated load changes the result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livetally.plans import chat, gifts
from livetally.schemas import CHAT_TOPIC, GIFT_TOPIC, NAME_HISTORY, NAME_SEEN
from livetally.session import new_scratch_dir
from livetally.sources.log import RECORD_KEY
from livetally.streaming.sinks import write_partitions

BUCKETS = 64


def names_seen(log: DataFrame) -> DataFrame:
    """Each decodable record that gives an account a nickname: uid, nickname, timestamp and record id."""
    kept = ["partition", "offset", "timestamp", "uid"]
    spoken = chat.chat_messages(log, *kept, "snick").withColumnRenamed("snick", "nickname").withColumn("topic", F.lit(CHAT_TOPIC))
    given = gifts.gift_decode(log).select(*kept, F.col("nickName").alias("nickname"), F.lit(GIFT_TOPIC).alias("topic"))
    return spoken.unionByName(given).where("uid <> 0 and nickname is not null")


def name_history(seen: DataFrame) -> DataFrame:
    """One row for each run of an account's records with one nickname.

    Runs are first found within each hour and then joined, so the records of a busy account
    are shared by many tasks.
    """
    place = F.struct("timestamp", "topic", "partition", "offset")
    hourly = seen.select("uid", "nickname", F.date_trunc("hour", "timestamp").alias("hour"), place.alias("first"), F.lit(1).alias("records"))
    runs = _joined_runs(_joined_runs(hourly, ["uid", "hour"]), ["uid"])
    order = Window.partitionBy("uid").orderBy("first")
    return runs.select("uid", F.row_number().over(order).alias("version"), "nickname", F.col("first.timestamp").alias("valid_from"),
                       F.lead("first.timestamp").over(order).alias("valid_to"), "records")


def _joined_runs(runs: DataFrame, within: list[str]) -> DataFrame:
    """Neighbouring runs (first, records) with the same nickname made one."""
    order = Window.partitionBy(*within).orderBy("first")
    renamed = F.coalesce(F.lag("nickname").over(order) != F.col("nickname"), F.lit(True))
    numbered = runs.withColumn("renamed", renamed.cast("long")).withColumn("run", F.sum("renamed").over(order))
    return numbered.groupBy(*within, "run", "nickname").agg(F.min("first").alias("first"), F.sum("records").alias("records"))


def load_name_history(log: DataFrame, table: str) -> None:
    """Add the records of ``log`` to the history at path ``table``. Run one load at a time."""
    spark = log.sparkSession
    arrived = new_scratch_dir(spark, "names-arrived")
    names_seen(log).withColumn("bucket", F.pmod(F.xxhash64("uid"), F.lit(BUCKETS)).cast("int")).write.parquet(arrived)
    new = spark.read.schema(NAME_SEEN).parquet(arrived)
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if not touched:
        return
    known = _read(spark, f"{table}/seen", NAME_SEEN)
    if known is not None:
        new = new.join(known.where(F.col("bucket").isin(touched)).select(*RECORD_KEY), RECORD_KEY, "left_anti")
    new.hint("rebalance", F.col("bucket")).write.mode("append").partitionBy("bucket").parquet(f"{table}/seen")
    seen = spark.read.schema(NAME_SEEN).parquet(f"{table}/seen").where(F.col("bucket").isin(touched))
    history = name_history(seen).withColumn("bucket", F.pmod(F.xxhash64("uid"), F.lit(BUCKETS)).cast("int"))
    write_partitions(history.hint("rebalance", F.col("bucket")), f"{table}/history", "bucket")


def read_name_history(spark: SparkSession, table: str) -> DataFrame:
    """The history at path ``table``; empty before the first load."""
    stored = _read(spark, f"{table}/history", NAME_HISTORY)
    return spark.createDataFrame([], NAME_HISTORY) if stored is None else stored.select(*NAME_HISTORY.fieldNames())


def _read(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


NAME_HISTORY_SQL = f"""WITH m AS ({chat.CHAT_DECODE_SQL}), g AS ({gifts.GIFT_DECODE_SQL}),
seen AS (
  SELECT uid, snick AS nickname, "timestamp" AS t, 'dy_danmu' AS topic, "partition" AS p, "offset" AS o FROM m
  UNION ALL SELECT uid, "nickName", "timestamp", 'dy_gift', "partition", "offset" FROM g),
marked AS (
  SELECT *, CASE WHEN lag(nickname) OVER a = nickname THEN 0 ELSE 1 END AS renamed FROM seen
  WHERE uid <> 0 AND nickname IS NOT NULL WINDOW a AS (PARTITION BY uid ORDER BY t, topic, p, o)),
numbered AS (SELECT *, sum(renamed) OVER (PARTITION BY uid ORDER BY t, topic, p, o) AS version FROM marked),
runs AS (SELECT uid, CAST(version AS INTEGER) AS version, nickname, min(t) AS valid_from, count(*) AS records FROM numbered GROUP BY ALL)
SELECT uid, version, nickname, valid_from, lead(valid_from) OVER (PARTITION BY uid ORDER BY version) AS valid_to, records FROM runs"""
