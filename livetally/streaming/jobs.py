"""Streaming jobs over the live log: boards, staging, record merge, audits and replay.

Every job takes the log as a streaming DataFrame with the envelope columns (Kafka, or a
folder of archived log files), writes to folders it is given, and returns the started
queries. ``trigger`` is a ``DataStreamWriter.trigger`` keyword dict; the default refresh
is every 5 seconds, and ``{"availableNow": True}`` processes what is there and stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from livetally.functions.tokens import word_array
from livetally.operators.joins import bounded_broadcast
from livetally.operators.ranking import top_n_per_group
from livetally.plans import boards, chat, gifts
from livetally.plans.records import merge_records
from livetally.schemas import CHAT_TOPIC, GIFT_TOPIC
from livetally.sources.log import key_text, on_topics
from livetally.streaming.boards import (distinct_stream, start_all_time_top, start_complete,
                                        start_window_counts, start_window_top)
from livetally.session import use_rocksdb_state
from livetally.streaming.sinks import append_batch, read_counts, read_current, write_changed_counts, write_current, write_partitions

PREVIEW_ROWS = 10
INSPECT_TRIGGER = {"processingTime": "2 seconds"}
AUDIT_TRIGGER = {"processingTime": "5 seconds"}
REPLAY_TRIGGER = {"processingTime": "20 seconds"}


# --- stream items -----------------------------------------------------------------------

RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp"]


def chat_stream(log: DataFrame, column: str, *, delay: str | None = None, horizon: str | None = None) -> DataFrame:
    """``timestamp`` and one decoded column of chat messages, each record once (see ``distinct_stream``).

    Messages are decoded before copies are dropped, so that no payload is shuffled. With
    ``delay`` the watermark is set before, because it follows all chat records, decodable or not.
    """
    recs = on_topics(log, CHAT_TOPIC)
    if delay is not None:
        recs = recs.withWatermark("timestamp", delay)
    msgs = chat.decode_chat(recs).where("decoded").withColumn("topic", F.lit(CHAT_TOPIC)).select(*RECORD_COLUMNS, column)
    msgs = msgs.dropDuplicates(RECORD_COLUMNS) if delay is not None else distinct_stream(msgs, horizon=horizon)
    return msgs.select("timestamp", column)


def word_items(log: DataFrame, *, delay: str | None = None, horizon: str | None = None) -> DataFrame:
    """One row per kept word: timestamp, word."""
    msgs = chat_stream(log, "content", delay=delay, horizon=horizon)
    return msgs.select("timestamp", F.explode(word_array(F.col("content"))).alias("word"))


def room_items(log: DataFrame, *, delay: str | None = None, horizon: str | None = None) -> DataFrame:
    """One row per chat record: timestamp, room (the record key)."""
    recs = on_topics(log, CHAT_TOPIC).select(*RECORD_COLUMNS, key_text("key").alias("room"))
    return distinct_stream(recs, delay=delay, horizon=horizon).select("timestamp", "room")


def sender_items(log: DataFrame, *, delay: str | None = None, horizon: str | None = None) -> DataFrame:
    """One row per decodable chat message: timestamp, nickname."""
    return chat_stream(log, "snick", delay=delay, horizon=horizon).withColumnRenamed("snick", "nickname")


def dictionary_snapshot(spark: SparkSession, stored_dictionary: DataFrame, path: str) -> DataFrame:
    """Read the dictionary once: write it to ``path`` at start and join with that copy."""
    gifts.gift_dictionary_load(stored_dictionary).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gift_items(log: DataFrame, dictionary: DataFrame, *, delay: str | None = None,
               horizon: str | None = None) -> DataFrame:
    """Room, sender and name of decodable gift events, each record once, named from ``dictionary``.

    With ``delay`` the watermark follows the gift events themselves.
    """
    decoded = gifts.decode_gifts(on_topics(log, GIFT_TOPIC)).where("decoded").withColumn("topic", F.lit(GIFT_TOPIC))
    events = distinct_stream(decoded.select(*RECORD_COLUMNS, "gid", "rid", "nickName"), delay=delay, horizon=horizon)
    return gifts.name_gifts(events, bounded_broadcast(dictionary))


# --- board snapshot table -----------------------------------------------------------------

def write_boards(rows: DataFrame, out: str, batch_id: int) -> None:
    """Overwrite the snapshot rows (board, value, window_end) of the boards present.

    A board without a row keeps its previous value.
    """
    write_partitions(rows.select("value", "window_end", F.lit(batch_id).cast("long").alias("batch_id"), "board"),
                     out, "board")


def read_boards(spark: SparkSession, out: str) -> DataFrame:
    """The snapshot table: board, value, window_end, batch_id."""
    return spark.read.parquet(out).select("board", "value", "window_end", "batch_id")


def pair_boards(ranked: DataFrame) -> DataFrame:
    """Board rows ``[{"_1": item, "_2": n}]`` from ranked (board, rank, item, n[, window_end]) rows."""
    we = F.max("window_end") if "window_end" in ranked.columns else F.lit(None).cast("timestamp")
    return (ranked.groupBy("board")
            .agg(boards.pairs_value(ranked, "item", F.col("rank")).alias("items"), we.alias("window_end"))
            .where(F.size("items") > 0)
            .select("board", F.to_json("items", boards.JSON_NULLS).alias("value"), "window_end"))


RANKED = T.StructType([T.StructField("board", T.StringType()), T.StructField("part", T.StringType()), T.StructField("rank", T.IntegerType()),
                       T.StructField("item", T.StringType()), T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())])


def _item(board: str, item: Column, part: Column | None = None) -> Column:
    return F.struct(F.lit(board).alias("board"), (F.lit(None) if part is None else part).cast("string").alias("part"),
                    item.cast("string").alias("item"))


def _chat_items(words_board: str, rooms_board: str, users_board: str) -> Column:
    """What a decoded chat record adds to the three chat boards; undecodable ones only have a room."""
    words = F.transform(F.coalesce(word_array(F.col("content")), F.array().cast("array<string>")), lambda w: _item(words_board, w))
    room = F.array(_item(rooms_board, F.col("room_key")))
    return F.when(F.col("decoded"), F.concat(room, F.array(_item(users_board, F.col("snick"))), words)).otherwise(room)


def total_items(log: DataFrame, dictionary: DataFrame) -> DataFrame:
    """What the six all-time boards count, each record once: ``board``, ``part`` and ``item``.

    ``part`` is a room or gift name on the boards that have one list for each, else null.
    """
    chats = chat.decode_chat(on_topics(log, CHAT_TOPIC)).select(
        F.lit(CHAT_TOPIC).alias("topic"), "partition", "offset", "decoded", "room_key", "snick", "content")
    events = gifts.decode_gifts(on_topics(log, GIFT_TOPIC)).where("decoded").select(
        F.lit(GIFT_TOPIC).alias("topic"), "partition", "offset", "decoded", "gid", "rid", F.col("nickName").alias("snick"))
    records = distinct_stream(chats.unionByName(events, allowMissingColumns=True))
    named = gifts.name_gifts(records, dictionary)
    of_gift = F.array(_item(boards.GIFTS_BY_ROOM, F.col("gift_name"), F.col("rid")), _item(boards.GIFTS_BY_GIFT, F.col("snick"), F.col("gift_name")))
    of_chat = _chat_items(boards.WORDS, boards.ROOMS, boards.USERS)
    return named.select(F.inline(F.when(F.col("topic") == CHAT_TOPIC, of_chat).otherwise(of_gift)))


def window_items(log: DataFrame, delay: str) -> DataFrame:
    """What the three windowed boards count, each chat record once: ``timestamp``, ``board`` and ``item``."""
    recs = chat.decode_chat(on_topics(log, CHAT_TOPIC).withWatermark("timestamp", delay))
    once = recs.select("partition", "offset", "timestamp", "decoded", "room_key", "snick", "content").dropDuplicates(["partition", "offset", "timestamp"])
    return once.select("timestamp", F.inline(_chat_items(boards.WORDS_WINDOW, boards.ROOMS_WINDOW, boards.USERS_WINDOW))).drop("part")


def start_total_boards(items: DataFrame, *, out: str, checkpoint: str, k: int, senders: int, trigger: dict | None = None) -> StreamingQuery:
    """Keep the six all-time boards current at ``out`` from ``total_items``.

    A refresh gets only the counts that rose. The best of a ranked list are among them and the
    best so far; the gift counts of the rooms are kept as in ``write_changed_counts``.
    """
    keys = ["board", "part", "item"]
    counts = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ranking, room_gifts = f"{checkpoint}/ranking", f"{checkpoint}/room_gifts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.persist()
        of_room = F.col("board") == boards.GIFTS_BY_ROOM
        write_changed_counts(changed.where(of_room).select(F.col("part").cast("int").alias("rid"), F.col("item").alias("gift_name"), "n"),
                             room_gifts, batch_id)
        listed = changed.where(~of_room)
        before = read_current(spark, ranking, before=batch_id, schema=RANKED)
        if before is not None:
            listed = listed.unionByName(before.select(*keys, "n")).groupBy(*keys).agg(F.max("n").alias("n"))
        length = F.when(F.col("board") == boards.GIFTS_BY_GIFT, senders).otherwise(k)
        ranked = top_n_per_group(listed, ["board", "part"], "item", "n", max(k, senders)).where(F.col("rank") <= length).persist()
        write_current(ranked, ranking, batch_id)
        of_gift = ranked.where(F.col("part").isNotNull()).withColumnsRenamed({"part": "gift_name", "item": "sender"})
        stored = read_counts(spark, room_gifts, "rid int, gift_name string, n long, part string").persist()
        totals = stored.groupBy("gift_name").agg(F.sum("n").alias("n"))
        write_boards(pair_boards(ranked.where(F.col("part").isNull())).unionByName(boards.gifts_by_gift_board(of_gift))
                     .unionByName(boards.gifts_by_room_board(gifts.nest_room_gifts(stored))).unionByName(boards.gift_totals_board(totals)),
                     out, batch_id)
        for held in (changed, ranked, stored):
            held.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/query")
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_live_boards(spark: SparkSession, log: DataFrame, stored_dictionary: DataFrame, *,
                      out: str, checkpoint: str, k: int = chat.BOARD_SIZE,
                      senders: int = gifts.SENDERS_PER_GIFT,
                      delay: str = "0 seconds", trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep the nine boards current in the snapshot table at ``out``.

    One query counts the six all-time boards, one the three windowed ones. Both read the log
    themselves, so a refresh waits for no other job and nothing is kept beside their state: the
    counts, the offset ranges read so far, the record ids of open windows and the last minute's counts. Every refresh
    overwrites the rows of the boards it has, and an empty board keeps its previous value. To
    limit what a refresh takes, limit the log source. Windows close ``delay`` behind the newest
    chat record.
    """
    use_rocksdb_state(spark)
    dictionary = dictionary_snapshot(spark, stored_dictionary, f"{checkpoint}/dictionary")
    return [
        start_total_boards(total_items(log, dictionary), out=out, checkpoint=f"{checkpoint}/totals", k=k, senders=senders, trigger=trigger),
        start_window_top(window_items(log, delay), "item", group="board", k=k, checkpoint=f"{checkpoint}/windows", trigger=trigger,
                         newest_only=True, publish=lambda ranked, b: write_boards(pair_boards(ranked), out, b)),
    ]


# --- single-board streams -----------------------------------------------------------------

def start_top(items: DataFrame, key: str, *, out: str, checkpoint: str, k: int = chat.BOARD_SIZE,
              group: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """All-time top k (per group) kept current at ``out`` (read it with ``read_current``)."""
    return start_all_time_top(items, key, k=k, group=group, checkpoint=checkpoint, trigger=trigger,
                              publish=lambda ranked, b: write_current(ranked, out, b))


def start_top_window(items: DataFrame, key: str, *, out: str, checkpoint: str, k: int = chat.BOARD_SIZE,
                     group: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Top k (per group) of every closed window of watermarked ``items``, appended to ``out`` once per window."""
    return start_window_top(items, key, k=k, group=group, checkpoint=checkpoint, trigger=trigger,
                            publish=lambda ranked, b: append_batch(ranked, out, b))


def start_sliding_counts(items: DataFrame, key: str, *, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Closed-window counts of watermarked ``items``, appended to ``out`` once per window."""
    return start_window_counts(items, key, checkpoint=checkpoint, out=out, trigger=trigger)


def start_gifts_by_room(log: DataFrame, dictionary: DataFrame, *, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Gift counts of all rooms kept current at ``out`` (read them with ``read_gifts_by_room``).

    A refresh writes only the counts that rose, so its cost follows the traffic and not the
    number of rooms.
    """
    counts = gift_items(log, dictionary).groupBy("rid", "gift_name").agg(F.count(F.lit(1)).alias("n"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda b, i: write_changed_counts(b, out, i))
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def read_gifts_by_room(spark: SparkSession, out: str) -> DataFrame:
    """Every room's nested gift counts: rid, gifts[giftName, number]."""
    return gifts.nest_room_gifts(read_counts(spark, out))


def start_gift_totals(log: DataFrame, dictionary: DataFrame, *, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Totals of every gift name, rewritten at ``out`` after each refresh."""
    counts = gift_items(log, dictionary).groupBy("gift_name").agg(F.count(F.lit(1)).alias("n"))
    return start_complete(counts, checkpoint=checkpoint, trigger=trigger,
                          publish=lambda b, i: write_current(b, out, i))


def start_seen_keys(log: DataFrame, *, out: str, checkpoint: str, topics=(CHAT_TOPIC, GIFT_TOPIC),
                    trigger: dict | None = None) -> StreamingQuery:
    """Append each newly seen record key (as text) to ``out``; keys are never removed."""
    keys = on_topics(log, list(topics)).select(key_text("key").alias("key")).dropDuplicates(["key"])
    writer = (keys.writeStream.outputMode("append")
              .foreachBatch(lambda b, i: append_batch(b, out, i))
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


# --- staging, merge, audit, replay, inspection ---------------------------------------

def start_chat_staging(log: DataFrame, *, staging: str, quarantine: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Decode chat records once into an append-only staging table; rejects to quarantine.

    Each micro-batch writes its own folder in both tables, so a replayed batch rewrites
    the same rows: every record lands exactly once across restarts.
    """
    recs = distinct_stream(on_topics(log, CHAT_TOPIC))

    def stage(batch: DataFrame, batch_id: int) -> None:
        decoded = chat.decode_chat(batch).persist()
        append_batch(decoded.where("decoded").select(*chat.DECODED_COLUMNS), staging, batch_id)
        append_batch(decoded.where(~F.col("decoded")).select("partition", "offset", "timestamp", "value"),
                     quarantine, batch_id)
        decoded.unpersist()

    writer = (recs.writeStream.outputMode("append").foreachBatch(stage)
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def start_record_merge(log: DataFrame, *, target: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch into the record table at ``target`` (insert-only)."""
    writer = (log.writeStream.outputMode("append")
              .foreachBatch(lambda b, i: merge_records(b.sparkSession, b, target))
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()


def offset_ranges(batch: DataFrame, batch_id: int) -> DataFrame:
    """Per topic partition in the batch: from_offset, until_offset (exclusive), records."""
    per = batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("records"))
    total = Window.partitionBy()
    return per.select(F.lit(batch_id).cast("long").alias("batch_id"), "topic", "partition", "from_offset",
                      "until_offset", "records", F.sum("records").over(total).alias("batch_records"))


def start_offset_audit(log: DataFrame, *, out: str, checkpoint: str, preview: int = PREVIEW_ROWS,
                       trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch: append its offset ranges to ``out``, then print up to ``preview`` records.

    The source offsets are committed in the checkpoint after the batch's outputs.
    """
    recs = distinct_stream(log)

    def audit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(offset_ranges(batch, batch_id), out, batch_id)
        batch.select(key_text("key").alias("key"), key_text("value").alias("value")).show(preview, truncate=False)
        batch.unpersist()

    writer = (recs.writeStream.outputMode("append").foreachBatch(audit)
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or AUDIT_TRIGGER)).start()


def replayed(log: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset; unlisted partitions start at their first.

    The start-offset table grows with the number of log partitions, not with traffic; it
    is broadcast after a size check.
    """
    starts = start_offsets.select("topic", "partition", F.col("offset").alias("start")).distinct()
    joined = log.join(bounded_broadcast(starts), ["topic", "partition"], "left")
    return joined.where(F.col("start").isNull() | (F.col("offset") >= F.col("start"))).drop("start")


def start_offset_replay(log: DataFrame, start_offsets: DataFrame, *, out: str, ranges: str,
                        checkpoint: str, preview: int = PREVIEW_ROWS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Replay chat and gift records from given start offsets into ``out``.

    Per micro-batch it prints up to ``preview`` chat key/value pairs and appends the
    batch's offset ranges to ``ranges``.
    """
    recs = distinct_stream(replayed(on_topics(log, [CHAT_TOPIC, GIFT_TOPIC]), start_offsets))

    def replay(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch, out, batch_id)
        append_batch(offset_ranges(batch, batch_id), ranges, batch_id)
        (batch.where(F.col("topic") == CHAT_TOPIC)
         .select(key_text("key").alias("key"), key_text("value").alias("value")).show(preview, truncate=False))
        batch.unpersist()

    writer = (recs.writeStream.outputMode("append").foreachBatch(replay)
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or REPLAY_TRIGGER)).start()


INSPECT_SQL = """SELECT CAST(key AS STRING) AS key, CAST(value AS STRING) AS value, topic,
       CAST(`partition` AS STRING) AS `partition`, CAST(`offset` AS STRING) AS `offset`
FROM {view}"""


def start_topic_inspect(spark: SparkSession, log: DataFrame, *, out: str, checkpoint: str,
                        view: str = "log_records", print_rows: int = 20,
                        trigger: dict | None = None) -> StreamingQuery:
    """Expose the stream as view ``view``, select five text columns from it, print each batch.

    Every selected row is also appended to ``out``.
    """
    distinct_stream(log).createOrReplaceTempView(view)
    texts = spark.sql(INSPECT_SQL.format(view=view))

    def show(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_batch(batch, out, batch_id)
        batch.show(print_rows, truncate=False)
        batch.unpersist()

    writer = (texts.writeStream.outputMode("append").foreachBatch(show)
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or INSPECT_TRIGGER)).start()


# --- Reference SQL (DuckDB) -------------------------------------------------------------

REPLAYED_RECORDS_SQL = """WITH starts AS (SELECT DISTINCT topic, "partition", "offset" AS start FROM replay_offsets)
SELECT DISTINCT l.key, l.value, l.topic, l."partition", l."offset", l."timestamp"
FROM topic_log l LEFT JOIN starts s ON l.topic = s.topic AND l."partition" = s."partition"
WHERE l.topic IN ('dy_danmu', 'dy_gift') AND (s.start IS NULL OR l."offset" >= s.start)"""

INSPECTED_RECORDS_SQL = """SELECT DISTINCT decode(key) AS key, decode(value) AS value, topic,
       CAST("partition" AS VARCHAR) AS "partition", CAST("offset" AS VARCHAR) AS "offset"
FROM topic_log"""
