"""Rooms in numbers: a warehouse table of daily totals, and how chat responds to gifts.

Rooms here are the decoded room ids of the payloads, with 0 for records without one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livetally.plans import chat, gifts
from livetally.schemas import ROOM_DAY
from livetally.streaming.sinks import write_partitions

DAY_MICROS = 86_400_000_000
RESPONSE_SECONDS = 60


def utc_day(timestamp: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / DAY_MICROS).cast("int"))


def room_daily_totals(log: DataFrame) -> DataFrame:
    """Messages, chatters, gifts and givers per UTC day and room.

    Account 0 stands for no account: its records count, but it is nobody. Records are first
    counted per account, so a busy room is shared by many tasks.
    """
    kinds = {"messages": chat.chat_messages(log, "partition", "offset", "timestamp", "rid", "uid"),
             "gifts": gifts.gift_decode(log).select("partition", "offset", "timestamp", "rid", "uid")}
    seen = [rows.select(utc_day(F.col("timestamp")).alias("day"), "rid", "uid", *[F.lit(int(k == kind)).alias(k) for k in kinds])
            for kind, rows in kinds.items()]
    accounts = seen[0].unionByName(seen[1]).groupBy("day", "rid", "uid").agg(*[F.sum(k).alias(k) for k in kinds])
    known = F.col("uid") != 0
    return accounts.groupBy("day", "rid").agg(
        F.sum("messages").alias("messages"), F.count_if(known & (F.col("messages") > 0)).alias("chatters"),
        F.sum("gifts").alias("gifts"), F.count_if(known & (F.col("gifts") > 0)).alias("givers"))


def load_room_days(log: DataFrame, table: str, days: Collection[dt.date] | None = None) -> None:
    """Replace the given days (default: all days in ``log``) in the table at path ``table``.

    Other days keep their rows. A given day without records in ``log`` ends up without rows.
    """
    if days is None:
        write_partitions(room_daily_totals(log), table, "day")
        return
    if not days:
        return
    start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (min(days), max(days) + dt.timedelta(days=1)))
    chosen = log.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)) & utc_day(F.col("timestamp")).isin(list(days)))
    # A row without a room in each chosen day makes sure that the day is replaced; readers skip it.
    marks = log.sparkSession.createDataFrame([(d, *[None] * 5) for d in sorted(set(days))], ROOM_DAY)
    write_partitions(room_daily_totals(chosen).unionByName(marks), table, "day")


def read_room_days(spark: SparkSession, table: str) -> DataFrame:
    """The table of daily totals at path ``table``."""
    return spark.read.schema(ROOM_DAY).parquet(table).where("rid is not null").select(*ROOM_DAY.fieldNames())


def gift_chat_response(log: DataFrame, stored_dictionary: DataFrame, seconds: int = RESPONSE_SECONDS) -> DataFrame:
    """Per gift name: events, and messages in the room within ``seconds`` before and after them.

    Messages aren't paired with events. Time is cut into spans of ``seconds``, and running
    message counts within a room's span are read at three points for each event: its own time
    and ``seconds`` before and after it. So the work grows with messages plus events, and a
    busy room is shared by many tasks.
    """
    width = seconds * 1_000_000
    dictionary = gifts.gift_dictionary_load(stored_dictionary)
    at = F.unix_micros("timestamp").alias("at")
    messages = chat.chat_messages(log, "partition", "offset", "timestamp", "rid").groupBy("rid", at).agg(F.count("*").alias("messages"))
    events = gifts.named_gift_events(log, dictionary, "rid", "timestamp", "gift_name").groupBy("rid", at, "gift_name").agg(F.count("*").alias("events"))
    probes = events.withColumn("step", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))).withColumn("at", F.col("at") + F.col("step") * width)
    both = probes.unionByName(messages, allowMissingColumns=True).withColumn("span", F.floor(F.col("at") / width))
    span = Window.partitionBy("rid", "span")
    # at equal times events stand before messages, so only earlier messages are counted
    running = span.orderBy("at", F.col("messages").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = both.withColumn("earlier", F.coalesce(F.sum("messages").over(running), F.lit(0))) \
        .withColumn("later", F.coalesce(F.sum("messages").over(span), F.lit(0)) - F.col("earlier")).where("events is not null")

    def total(rest_of: int, start_of: int) -> Column:
        near = F.when(F.col("step") == rest_of, F.col("later")).when(F.col("step") == start_of, F.col("earlier")).otherwise(0)
        return F.sum(near * F.col("events"))

    return counted.groupBy("gift_name").agg(F.sum(F.when(F.col("step") == 0, F.col("events"))).alias("events"),
                                            total(-1, 0).alias("messages_before"), total(0, 1).alias("messages_after"))


ROOM_DAILY_SQL = f"""WITH m AS ({chat.CHAT_DECODE_SQL}), g AS ({gifts.GIFT_DECODE_SQL}),
records AS (SELECT "timestamp", rid, uid, true AS is_chat FROM m UNION ALL SELECT "timestamp", rid, uid, false FROM g)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, rid,
       count(*) FILTER (is_chat) AS messages, count(DISTINCT uid) FILTER (is_chat AND uid <> 0) AS chatters,
       count(*) FILTER (NOT is_chat) AS gifts, count(DISTINCT uid) FILTER (NOT is_chat AND uid <> 0) AS givers
FROM records GROUP BY ALL"""

GIFT_CHAT_RESPONSE_SQL = f"""WITH m AS ({chat.CHAT_DECODE_SQL}), g AS ({gifts.GIFT_ENRICH_SQL}),
near AS (
  SELECT g."partition", g."offset", g.gift_name,
         count(*) FILTER (m."timestamp" < g."timestamp") AS before, count(*) FILTER (m."timestamp" >= g."timestamp") AS after
  FROM g LEFT JOIN m ON m.rid = g.rid AND m."timestamp" >= g."timestamp" - INTERVAL 60 SECOND
                    AND m."timestamp" < g."timestamp" + INTERVAL 60 SECOND
  GROUP BY ALL)
SELECT gift_name, count(*) AS events, CAST(sum(before) AS BIGINT) AS messages_before, CAST(sum(after) AS BIGINT) AS messages_after
FROM near GROUP BY gift_name"""
