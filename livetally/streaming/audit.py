"""Checking a live job: the totals in its stored state against a recount of the log.

The state is read with Spark's state data source, so the job needn't run, and nothing it
published is trusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.plans import boards, chat, gifts

AUDITED = {boards.WORDS: "words", boards.ROOMS: "rooms", boards.USERS: "users", boards.GIFTS_BY_ROOM: "gifts"}


def stored_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Totals that a stopped live job (see ``start_live_boards``) holds at ``checkpoint``: board, item, n."""
    query = f"{checkpoint}/totals/query"
    operators = spark.read.format("state-metadata").load(query)
    (counts,) = operators.where("operatorName = 'stateStoreSave'").select("operatorId").distinct().collect()
    state = spark.read.format("statestore").option("operatorId", counts.operatorId).load(query)
    names = F.create_map(*[F.lit(x) for pair in AUDITED.items() for x in pair])
    return (state.select(names[F.col("key.board")].alias("board"), "key.item", F.col("value.count").alias("n"))
            .where("board is not null").groupBy("board", "item").agg(F.sum("n").alias("n")))


def recounted_totals(log: DataFrame, stored_dictionary: DataFrame) -> DataFrame:
    """The same totals counted from the log: board, item, n."""
    counts = {"words": chat.word_counts(log), "rooms": chat.room_message_counts(log), "users": chat.sender_message_counts(log),
              "gifts": gifts.gift_totals(log, stored_dictionary)}
    tables = [df.select(F.lit(board).alias("board"), F.col(df.columns[0]).alias("item"), "n") for board, df in counts.items()]
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def differing_totals(live: DataFrame, recount: DataFrame) -> DataFrame:
    """Items whose two totals differ: board, item, live_n, log_n (0 where absent) and missing."""
    none = F.lit(0).cast("long")
    both = live.select("board", "item", F.col("n").alias("live_n"), none.alias("log_n")).unionByName(
        recount.select("board", "item", none.alias("live_n"), F.col("n").alias("log_n")))
    sums = both.groupBy("board", "item").agg(F.sum("live_n").alias("live_n"), F.sum("log_n").alias("log_n"))
    return sums.where("live_n <> log_n").withColumn("missing", F.col("log_n") - F.col("live_n"))
