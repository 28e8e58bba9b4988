"""The nine published leaderboards, encoded as JSON values under their published names.

Board values keep the published shapes: ``[{"_1": item, "_2": n}]`` for the six chat
boards and the gift totals; ``[{"rid": ..., "gifts": [{"giftName": ..., "number": ...}]}]``
for the two nested gift boards (the per-gift board puts the gift name in ``rid`` and the
sender in ``giftName``). Nulls are written as null. Windowed boards publish the newest
window that has items and ends no later than the newest chat record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livetally.functions.tokens import word_array
from livetally.operators.counts import count_by
from livetally.operators.ranking import top_k, top_n_per_group
from livetally.plans import chat, gifts
from livetally.schemas import STAGED_CHAT, STAGED_GIFT
from livetally.sources.log import distinct_records

JSON_NULLS = {"ignoreNullFields": "false"}

WORDS_WINDOW = "dy_danmu_wordsWindow"
WORDS = "dy_danmu_words"
ROOMS_WINDOW = "dy_danmu_roomWindow"
ROOMS = "dy_danmu_room"
USERS_WINDOW = "dy_danmu_liveUserWindow"
USERS = "dy_danmu_liveUser"
GIFTS_BY_ROOM = "dy_giftByRoom"
GIFTS_BY_GIFT = "dy_giftByGift"
GIFT_TOTALS = "dy_giftall"

PAIR_BOARDS = [WORDS_WINDOW, WORDS, ROOMS_WINDOW, ROOMS, USERS_WINDOW, USERS, GIFT_TOTALS]
PAIR_SCHEMA = T.ArrayType(T.StructType([T.StructField("_1", T.StringType()),
                                        T.StructField("_2", T.LongType())]))


def _board_row(df: DataFrame, board: str, value: Column, window_end: Column | None = None) -> DataFrame:
    """One (board, value, window_end) row from an aggregate; an empty board gives none."""
    we = window_end if window_end is not None else F.lit(None).cast("timestamp")
    return (df.agg(value.alias("items"), we.alias("window_end"))
            .where(F.size("items") > 0)
            .select(F.lit(board).alias("board"), F.to_json("items", JSON_NULLS).alias("value"),
                    "window_end"))


def pairs_value(ranked: DataFrame, key_col: str, order: Column) -> Column:
    """Aggregate expression: ``[{"_1": key, "_2": n}]`` sorted by ``order`` (a sortable column)."""
    entry = F.struct(order.alias("o"), F.col(key_col).cast("string").alias("_1"), F.col("n").alias("_2"))
    return F.transform(F.array_sort(F.collect_list(entry)),
                       lambda e: F.struct(e["_1"].alias("_1"), e["_2"].alias("_2")))


def ranked_board(ranked: DataFrame, board: str, key_col: str) -> DataFrame:
    """A board from rows with rank, key, n (at most k rows)."""
    return _board_row(ranked, board, pairs_value(ranked, key_col, F.col("rank")))


def time_range(rows: DataFrame) -> tuple[int, int] | None:
    """The oldest and newest ``timestamp`` in microseconds, or None without rows."""
    us = F.unix_micros("timestamp")
    oldest, newest = rows.agg(F.min(us), F.max(us)).first()
    return None if newest is None else (oldest, newest)


def _between(rows: DataFrame, start: int, end: int) -> DataFrame:
    """Rows from ``start`` to before ``end``; as literals, the bounds reach the scan."""
    return rows.where((F.col("timestamp") >= F.timestamp_micros(F.lit(start))) & (F.col("timestamp") < F.timestamp_micros(F.lit(end))))


def newest_window_counts(items: DataFrame, key: str, times: tuple[int, int] | None,
                         window_seconds: int = chat.WINDOW_SECONDS,
                         slide_seconds: int = chat.SLIDE_SECONDS) -> DataFrame:
    """Counts of the newest window with items that ends at or before the newest of ``times``.

    ``times`` is the time range of the records that ``items`` (timestamp, key) come from. With
    e_max the last slide boundary in it and t the newest item before e_max, the window ends at
    the last slide boundary at or before t + window, but no later than e_max. The newest item is
    looked for in the last window before e_max, then in ever longer spans up to the oldest
    record, so usually one window of records is read and split into items, not all of them.
    Columns: window_end, key, n.
    """
    slide, width = slide_seconds * 1_000_000, window_seconds * 1_000_000
    oldest, newest = times or (0, 0)
    e_max = end = newest // slide * slide
    start, span = end, width
    while start > oldest:
        start, before = start - span, start
        found = time_range(_between(items, start, before))
        if found:
            end = min(e_max, (found[1] + width) // slide * slide)
            break
        span *= 16
    return (_between(items, end - width, end).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .select(F.timestamp_micros(F.lit(end)).alias("window_end"), key, "n"))


def newest_window_board(items: DataFrame, board: str, key: str, times: tuple[int, int] | None, k: int) -> DataFrame:
    """The board of the newest window that ends within ``times`` (see ``newest_window_counts``)."""
    counts = newest_window_counts(items, key, times)
    ranked = top_n_per_group(counts, "window_end", key, "n", k)
    return _board_row(ranked, board, pairs_value(ranked, key, F.col("rank")), F.max("window_end"))


def gift_totals_board(totals: DataFrame) -> DataFrame:
    """``dy_giftall``: every gift name with its total, by n desc then name asc."""
    order = F.struct((-F.col("n")).alias("neg"), F.col("gift_name"))
    return _board_row(totals, GIFT_TOTALS, pairs_value(totals, "gift_name", order))


def gifts_by_room_board(nested: DataFrame) -> DataFrame:
    """``dy_giftByRoom``: every room by numeric id, each with its nested gift list.

    Each room's JSON fragment is built in parallel; only the final list of fragments,
    which is the published value itself, is assembled in one task.
    """
    frag = F.to_json(F.struct(F.col("rid").cast("string").alias("rid"), F.col("gifts")), JSON_NULLS)
    parts = nested.select(F.col("rid"), frag.alias("frag"))
    joined = parts.agg(F.array_sort(F.collect_list(F.struct("rid", "frag"))).alias("items"))
    return (joined.where(F.size("items") > 0)
            .select(F.lit(GIFTS_BY_ROOM).alias("board"),
                    F.concat(F.lit("["), F.array_join(F.transform("items", lambda e: e["frag"]), ","),
                             F.lit("]")).alias("value"),
                    F.lit(None).cast("timestamp").alias("window_end")))


def gifts_by_gift_board(top_senders: DataFrame) -> DataFrame:
    """``dy_giftByGift``: per gift name (ascending), its senders in rank order."""
    per_gift = (top_senders.groupBy("gift_name")
                .agg(F.array_sort(F.collect_list(F.struct("rank", "sender", "n"))).alias("s"))
                .select(F.col("gift_name").alias("rid"),
                        F.transform("s", lambda e: F.struct(e["sender"].alias("giftName"),
                                                            e["n"].alias("number"))).alias("gifts")))
    value = F.transform(F.array_sort(F.collect_list(F.struct("rid", "gifts"))),
                        lambda e: F.struct(e["rid"].alias("rid"), e["gifts"].alias("gifts")))
    return _board_row(per_gift, GIFTS_BY_GIFT, value)


def staged_records(log: DataFrame, path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Chat and gift records, each once, decoded once: (chat rows, gift rows).

    Chat rows keep undecodable records (flag ``decoded``) because rooms count them. With
    ``path`` the rows are written there as Parquet and read back, so the boards built on
    them share one JSON pass and one dedup shuffle and each reads only its own columns;
    the written table also cuts the lineage, so a lost executor costs a re-read, not a
    re-decode of the log.
    """
    chat_rows = distinct_records(chat.decode_chat(chat.chat_records(log)), *STAGED_CHAT.fieldNames())
    gift_rows = distinct_records(gifts.decode_gifts(gifts.gift_records(log)), *STAGED_GIFT.fieldNames())
    if path is None:
        return chat_rows, gift_rows
    spark = log.sparkSession
    chat_rows.write.mode("errorifexists").parquet(f"{path}/chat")
    gift_rows.write.mode("errorifexists").parquet(f"{path}/gift")
    return (spark.read.schema(STAGED_CHAT).parquet(f"{path}/chat"),
            spark.read.schema(STAGED_GIFT).parquet(f"{path}/gift"))


def boards_from_records(chat_rows: DataFrame, gift_rows: DataFrame, dictionary: DataFrame,
                        k: int = chat.BOARD_SIZE, senders: int = gifts.SENDERS_PER_GIFT) -> DataFrame:
    """All nine boards from staged chat and gift rows and the loaded dictionary."""
    msgs = chat_rows.where("decoded")
    words = msgs.select("timestamp", F.explode(word_array(F.col("content"))).alias("word"))
    rooms = chat_rows.select("timestamp", F.col("room_key").alias("room"))
    users = msgs.select("timestamp", F.col("snick").alias("nickname"))
    times = time_range(chat_rows)
    named = gifts.name_gifts(gift_rows.where("decoded"), dictionary)
    senders_n = count_by(named.withColumnRenamed("nickName", "sender"), ["gift_name", "sender"])
    parts = [
        newest_window_board(words, WORDS_WINDOW, "word", times, k),
        ranked_board(top_k(count_by(words, ["word"]), "word", "n", k), WORDS, "word"),
        newest_window_board(rooms, ROOMS_WINDOW, "room", times, k),
        ranked_board(top_k(count_by(rooms, ["room"]), "room", "n", k), ROOMS, "room"),
        newest_window_board(users, USERS_WINDOW, "nickname", times, k),
        ranked_board(top_k(count_by(users, ["nickname"]), "nickname", "n", k), USERS, "nickname"),
        gifts_by_room_board(gifts.nest_room_gifts(count_by(named, ["rid", "gift_name"]))),
        gifts_by_gift_board(top_n_per_group(senders_n, "gift_name", "sender", "n", senders)),
        gift_totals_board(count_by(named, ["gift_name"])),
    ]
    out = parts[0]
    for b in parts[1:]:
        out = out.unionByName(b)
    return out


def board_snapshots(log: DataFrame, stored_dictionary: DataFrame, k: int = chat.BOARD_SIZE,
                    senders: int = gifts.SENDERS_PER_GIFT, staging_path: str | None = None) -> DataFrame:
    """All nine boards as rows: board, value (JSON text), window_end (windowed boards only).

    ``staging_path`` (a new folder) stages the decoded records once for all boards.
    """
    chat_rows, gift_rows = staged_records(log, staging_path)
    return boards_from_records(chat_rows, gift_rows, gifts.gift_dictionary_load(stored_dictionary), k, senders)


def json_array_expand(boards: DataFrame, board_col: str = "board", value_col: str = "value") -> DataFrame:
    """Expand ``[{"_1": item, "_2": n}]`` values back into rows: board, pos, item, n.

    A lone object counts as a one-element array; a value that fails to parse gives no rows.
    """
    parsed = F.from_json(F.col(value_col), PAIR_SCHEMA)
    return boards.select(F.col(board_col).alias("board"),
                         F.posexplode(parsed).alias("pos", "e"))\
        .select("board", "pos", F.col("e._1").alias("item"), F.col("e._2").alias("n"))
