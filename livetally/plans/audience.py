"""What accounts do in and between rooms: chatters who start to give, and moves from room to room.

Rooms are the decoded room ids of the payloads, with 0 for records without one. Account 0 stands
for no account and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livetally.plans import chat, gifts

MOVE_MINUTES = 30


def account_records(log: DataFrame) -> DataFrame:
    """Decodable chat and gift records of known accounts, each once: topic, partition, offset, uid, rid, at (microseconds)."""
    columns = ["partition", "offset", "timestamp", "uid", "rid"]
    both = chat.chat_messages(log, *columns).select(F.lit("chat").alias("topic"), *columns).unionByName(
        gifts.gift_decode(log).select(F.lit("gift").alias("topic"), *columns))
    return both.where("uid <> 0").withColumn("at", F.unix_micros("timestamp")).drop("timestamp")


def giver_conversion(log: DataFrame) -> DataFrame:
    """Per room: chatters, those whose first gift follows their first message, and what came before that gift.

    ``median_messages`` and ``median_seconds`` are over the converted chatters: their messages
    before the first gift, and the time from first message to first gift.
    """
    # one row for each moment of an account in a room, so that a spammer's messages are counted before they meet
    moments = account_records(log).groupBy("rid", "uid", "topic", "at").agg(F.count("*").alias("n"))
    first = moments.groupBy("rid", "uid").agg(F.min(F.when(F.col("topic") == "chat", F.col("at"))).alias("message"),
                                              F.min(F.when(F.col("topic") == "gift", F.col("at"))).alias("gift")).where("message is not null")
    converted = first.where("gift > message")
    earlier = moments.where("topic = 'chat'").join(converted, ["rid", "uid"]).where("at < gift").groupBy("rid", "uid").agg(
        F.sum("n").alias("messages"), (F.first("gift") - F.first("message")).alias("wait"))
    medians = earlier.groupBy("rid").agg(F.count("*").alias("converted"), F.median("messages").alias("median_messages"),
                                         (F.median("wait") / 1_000_000).alias("median_seconds"))
    chatters = first.groupBy("rid").agg(F.count("*").alias("chatters"))
    return chatters.join(medians, "rid", "left").select("rid", "chatters", F.coalesce("converted", F.lit(0).cast("long")).alias("converted"),
                                                        "median_messages", "median_seconds")


def room_audience_flow(log: DataFrame, minutes: int = MOVE_MINUTES) -> DataFrame:
    """How often accounts go from one room to another within ``minutes``: from_rid, to_rid, moves, accounts.

    Records are paired inside spans of that length; the first one of a span looks at the last
    one of the span before. So a very active account is shared by many tasks.
    """
    width = minutes * 60_000_000
    records = account_records(log).withColumn("span", F.floor(F.col("at") / width))
    record = F.struct("at", "topic", "partition", "offset", "rid")
    last = records.groupBy("uid", "span").agg(F.max(record).alias("carried")).withColumn("span", F.col("span") + 1)
    inside = F.lag(record).over(Window.partitionBy("uid", "span").orderBy("at", "topic", "partition", "offset"))
    pairs = records.withColumn("inside", inside).join(last, ["uid", "span"], "left").withColumn("before", F.coalesce("inside", "carried"))
    moves = pairs.where((F.col("before.rid") != F.col("rid")) & (F.col("at") - F.col("before.at") <= width))
    per_account = moves.groupBy(F.col("before.rid").alias("from_rid"), F.col("rid").alias("to_rid"), "uid").agg(F.count("*").alias("n"))
    return per_account.groupBy("from_rid", "to_rid").agg(F.sum("n").alias("moves"), F.count("*").alias("accounts"))


_RECORDS_SQL = f"""m AS ({chat.CHAT_DECODE_SQL}), g AS ({gifts.GIFT_DECODE_SQL}),
records AS (SELECT 1 AS kind, "partition", "offset", epoch_us("timestamp") AS us, uid, rid FROM m WHERE uid <> 0
            UNION ALL SELECT 2, "partition", "offset", epoch_us("timestamp"), uid, rid FROM g WHERE uid <> 0)"""

GIVER_CONVERSION_SQL = f"""WITH {_RECORDS_SQL},
firsts AS (SELECT rid, uid, min(us) FILTER (kind = 1) AS message, min(us) FILTER (kind = 2) AS gift FROM records GROUP BY ALL),
chatters AS (SELECT *, gift > message AS gives, (SELECT count(*) FROM records r WHERE r.rid = f.rid AND r.uid = f.uid AND kind = 1 AND us < gift) AS n
             FROM firsts f WHERE message IS NOT NULL)
SELECT rid, count(*) AS chatters, count(*) FILTER (gives) AS converted, CAST(median(n) FILTER (gives) AS DOUBLE) AS median_messages,
       median(gift - message) FILTER (gives) / 1000000 AS median_seconds
FROM chatters GROUP BY rid"""

ROOM_AUDIENCE_FLOW_SQL = f"""WITH {_RECORDS_SQL},
paired AS (SELECT uid, rid, us, lag(rid) OVER w AS from_rid, lag(us) OVER w AS before
           FROM records WINDOW w AS (PARTITION BY uid ORDER BY us, kind, "partition", "offset"))
SELECT from_rid, rid AS to_rid, count(*) AS moves, count(DISTINCT uid) AS accounts
FROM paired WHERE from_rid <> rid AND us - before <= {MOVE_MINUTES * 60_000_000} GROUP BY ALL"""
