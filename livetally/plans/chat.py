"""Chat traffic: decoding, words, and the room, word and nickname boards.

Every function takes the log as a DataFrame (batch or, where noted, streaming) and returns
a DataFrame; keys, window sizes and cut-offs are parameters. Records repeated by the
at-least-once archive count once; payload retries at new offsets count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livetally.functions.decode import CHAT_SPEC, decode_json
from livetally.functions.tokens import (MAX_DICTIONARY_BYTES, best_path, explode_words, segment_column, segmented_tokens,
                                        word_array)
from livetally.operators.counts import count_by, sliding_counts
from livetally.operators.ranking import approx_top_k, top_k, top_n_per_group
from livetally.schemas import CHAT_TOPIC, GIFT_TOPIC
from livetally.sources.log import distinct_records, key_text, on_topics, value_text

BOARD_SIZE = 10
WINDOW_SECONDS = 60
SLIDE_SECONDS = 5
DECODED_COLUMNS = ["partition", "offset", "timestamp", "room_key", "uid", "snick", "content", "date", "rid"]


def chat_records(log: DataFrame) -> DataFrame:
    """Chat records of the log, copies included."""
    return on_topics(log, CHAT_TOPIC)


def decode_chat(records: DataFrame, *, allow_unknown: bool = False) -> DataFrame:
    """Decoded columns plus ``decoded`` (strict rules) and ``value`` text, per record row."""
    df = records.select("partition", "offset", "timestamp",
                        key_text("key").alias("room_key"), value_text("value").alias("value"))
    return decode_json(df, "value", CHAT_SPEC, allow_unknown=allow_unknown)


def chat_messages(log: DataFrame, *columns: str, allow_unknown: bool = False) -> DataFrame:
    """Decodable chat messages, each record once, with the chosen decoded columns.

    Decoding is a narrow map step that runs once per row before the dedup shuffle, so
    only the requested decoded columns travel through it (a nickname board shuffles
    nicknames, not payloads).
    """
    cols = list(columns) or DECODED_COLUMNS
    decoded = decode_chat(chat_records(log), allow_unknown=allow_unknown).where("decoded")
    return distinct_records(decoded, *dict.fromkeys(["partition", "offset", *cols])).select(*cols)


def chat_decode(log: DataFrame, *, allow_unknown: bool = False) -> DataFrame:
    """Typed chat messages: partition, offset, timestamp, room_key, uid, snick, content, date, rid."""
    return chat_messages(log, *DECODED_COLUMNS, allow_unknown=allow_unknown)


def chat_decode_rejects(log: DataFrame, *, allow_unknown: bool = False) -> DataFrame:
    """Chat records that fail decoding, each once: partition, offset, timestamp, value text."""
    decoded = decode_chat(chat_records(log), allow_unknown=allow_unknown).where(~F.col("decoded"))
    return distinct_records(decoded, "partition", "offset", "timestamp", "value")


def chat_tokens(log: DataFrame) -> DataFrame:
    """One row per kept word occurrence: partition, offset, timestamp, position, word."""
    msgs = chat_messages(log, "partition", "offset", "timestamp", "content")
    return explode_words(msgs, "content", keep=["partition", "offset", "timestamp"])


def chat_tokens_dictionary(log: DataFrame, words: DataFrame, word_col: str = "word",
                           max_broadcast_bytes: int = MAX_DICTIONARY_BYTES) -> DataFrame:
    """Words with Chinese stretches segmented by longest match: partition, offset, position, word."""
    msgs = chat_messages(log, "partition", "offset", "content")
    tokens = segmented_tokens(msgs, words, "content", ["partition", "offset"], col=word_col,
                              max_bytes=max_broadcast_bytes)
    return tokens.select("partition", "offset", F.posexplode("tokens").alias("position", "word"))


def chat_tokens_best_path(log: DataFrame, words: DataFrame, word_col: str = "word") -> DataFrame:
    """Words with Chinese stretches cut into the best dictionary words: partition, offset, position, word.

    Longest match takes the first long word and may tear the next ones apart; here all
    choices of overlapping words are weighed (see ``functions.tokens.best_path``).
    """
    split = segment_column(log.sparkSession, words, word_col, split=best_path)
    msgs = chat_messages(log, "partition", "offset", "content")
    return msgs.select("partition", "offset", F.posexplode(split(F.col("content"))).alias("position", "word"))


def _words(log: DataFrame, with_time: bool = False) -> DataFrame:
    cols = ["partition", "offset", "timestamp", "content"] if with_time else ["partition", "offset", "content"]
    msgs = chat_messages(log, *cols)
    keep = ["timestamp"] if with_time else []
    return msgs.select(*keep, F.explode(word_array(F.col("content"))).alias("word"))


def word_items(log: DataFrame) -> DataFrame:
    """One row per kept word occurrence: timestamp, word."""
    return _words(log, with_time=True)


def room_items(log: DataFrame) -> DataFrame:
    """One row per chat record: timestamp, room."""
    return _rooms(log, with_time=True)


def sender_items(log: DataFrame) -> DataFrame:
    """One row per decodable chat message: timestamp, nickname."""
    return _senders(log, with_time=True)


def word_counts(log: DataFrame) -> DataFrame:
    """All-time occurrences of every word: word, n."""
    return count_by(_words(log), ["word"])


def top_words(log: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The k most frequent words over the whole log: rank, word, n."""
    return top_k(word_counts(log), "word", "n", k)


def top_words_approx(log: DataFrame, k: int = BOARD_SIZE, eps: float = 0.0005) -> DataFrame:
    """Approximate top k words with count error at most eps * (word occurrences)."""
    return approx_top_k(_words(log), "word", k, eps)


def sliding_word_counts(log: DataFrame, window_seconds: int = WINDOW_SECONDS,
                        slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Occurrences of every word per sliding window: window_end, word, n."""
    return sliding_counts(_words(log, with_time=True), "timestamp", ["word"],
                          window_seconds=window_seconds, slide_seconds=slide_seconds)


def top_words_window(log: DataFrame, k: int = BOARD_SIZE, window_seconds: int = WINDOW_SECONDS,
                     slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """The k most frequent words of every window: window_end, rank, word, n."""
    return top_n_per_group(sliding_word_counts(log, window_seconds, slide_seconds),
                           "window_end", "word", "n", k)


def _rooms(log: DataFrame, with_time: bool = False) -> DataFrame:
    cols = ["partition", "offset", "timestamp", "key"] if with_time else ["partition", "offset", "key"]
    recs = distinct_records(chat_records(log), *cols)
    keep = ["timestamp"] if with_time else []
    return recs.select(*keep, key_text("key").alias("room"))


def room_message_counts(log: DataFrame) -> DataFrame:
    """All-time chat records per room key (payload never parsed): room, n."""
    return count_by(_rooms(log), ["room"])


def room_activity_sessions(log: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Bursts of chat per room: room, session_start, session_end, n.

    A message belongs to the burst of the one before it if it follows by less than
    ``gap_seconds``. Bursts are first found inside each hour, so a busy room is spread over many
    tasks, and then joined across hours, where only one row per burst is left.
    """
    hourly = _rooms(log, with_time=True).select("room", F.date_trunc("hour", "timestamp").alias("hour"),
                                                F.col("timestamp").alias("first"), F.col("timestamp").alias("last"), F.lit(1).alias("n"))
    bursts = _joined_bursts(hourly, ["room", "hour"], gap_seconds)
    return _joined_bursts(bursts, ["room"], gap_seconds).select(
        "room", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "n")


def _joined_bursts(bursts: DataFrame, within: list[str], gap_seconds: int) -> DataFrame:
    """Bursts (first, last, n) joined where less than the gap lies between them."""
    order = Window.partitionBy(*within).orderBy("first", "last")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) >= gap_seconds * 1_000_000
    numbered = bursts.withColumn("opens", F.coalesce(quiet, F.lit(True)).cast("long")).withColumn("burst", F.sum("opens").over(order))
    return numbered.groupBy(*within, "burst").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))


ROOM_ACTIVITY_SESSIONS_SQL = """WITH messages AS (
  SELECT DISTINCT "partition", "offset", decode(key) AS room, "timestamp" AS t FROM topic_log WHERE topic = 'dy_danmu'),
marked AS (
  SELECT room, t, CASE WHEN t - lag(t) OVER (PARTITION BY room ORDER BY t) < INTERVAL 60 SECOND THEN 0 ELSE 1 END AS opens FROM messages),
numbered AS (SELECT room, t, sum(opens) OVER (PARTITION BY room ORDER BY t ROWS UNBOUNDED PRECEDING) AS burst FROM marked)
SELECT room, min(t) AS session_start, max(t) AS session_end, count(*) AS n FROM numbered GROUP BY room, burst"""


def top_rooms(log: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The k rooms with the most chat records: rank, room, n."""
    return top_k(room_message_counts(log), "room", "n", k)


def top_rooms_approx(log: DataFrame, k: int = BOARD_SIZE, eps: float = 0.0005) -> DataFrame:
    """Approximate top k rooms with count error at most eps * (chat records)."""
    return approx_top_k(_rooms(log), "room", k, eps)


def sliding_room_counts(log: DataFrame, window_seconds: int = WINDOW_SECONDS,
                        slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Chat records per room and sliding window: window_end, room, n."""
    return sliding_counts(_rooms(log, with_time=True), "timestamp", ["room"],
                          window_seconds=window_seconds, slide_seconds=slide_seconds)


def top_rooms_window(log: DataFrame, k: int = BOARD_SIZE, window_seconds: int = WINDOW_SECONDS,
                     slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """The k busiest rooms of every window: window_end, rank, room, n."""
    return top_n_per_group(sliding_room_counts(log, window_seconds, slide_seconds),
                           "window_end", "room", "n", k)


def _senders(log: DataFrame, with_time: bool = False) -> DataFrame:
    cols = ["partition", "offset", "timestamp", "snick"] if with_time else ["partition", "offset", "snick"]
    msgs = chat_messages(log, *cols)
    keep = ["timestamp"] if with_time else []
    return msgs.select(*keep, F.col("snick").alias("nickname"))


def sender_message_counts(log: DataFrame) -> DataFrame:
    """All-time decodable messages per nickname (uid ignored): nickname, n."""
    return count_by(_senders(log), ["nickname"])


def top_users(log: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """The k nicknames with the most decodable messages: rank, nickname, n."""
    return top_k(sender_message_counts(log), "nickname", "n", k)


def top_users_approx(log: DataFrame, k: int = BOARD_SIZE, eps: float = 0.0005) -> DataFrame:
    """Approximate top k nicknames with count error at most eps * (decodable messages)."""
    return approx_top_k(_senders(log), "nickname", k, eps)


def sliding_sender_counts(log: DataFrame, window_seconds: int = WINDOW_SECONDS,
                          slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Decodable messages per nickname and sliding window: window_end, nickname, n."""
    return sliding_counts(_senders(log, with_time=True), "timestamp", ["nickname"],
                          window_seconds=window_seconds, slide_seconds=slide_seconds)


def top_users_window(log: DataFrame, k: int = BOARD_SIZE, window_seconds: int = WINDOW_SECONDS,
                     slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """The k most active nicknames of every window: window_end, rank, nickname, n."""
    return top_n_per_group(sliding_sender_counts(log, window_seconds, slide_seconds),
                           "window_end", "nickname", "n", k)


def seen_keys(log: DataFrame, topics=(CHAT_TOPIC, GIFT_TOPIC)) -> DataFrame:
    """Distinct record keys (as exact text) among records of ``topics``: key."""
    return on_topics(log, list(topics)).select(key_text("key").alias("key")).distinct()


# --- Reference SQL (DuckDB) -------------------------------------------------------------
# The same results stated in SQL over the stored tables, as an independent check of the
# plans above. Chat payloads never carry a '}' after their object, so the object is the
# text up to the last '}'.

_INT_OK = """CASE json_type(obj, '$.{f}')
      WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(obj, '$.{f}') AS INTEGER) IS NOT NULL
      WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(obj, '$.{f}') AS INTEGER) IS NOT NULL
      WHEN 'VARCHAR' THEN regexp_full_match(json_extract_string(obj, '$.{f}'), '-?[0-9]+')
                      AND TRY_CAST(json_extract_string(obj, '$.{f}') AS INTEGER) IS NOT NULL
      WHEN 'NULL' THEN true
      ELSE json_type(obj, '$.{f}') IS NULL END"""

_INT_VALUE = "COALESCE(TRY_CAST(json_extract_string(obj, '$.{f}') AS INTEGER), 0)"

_MILLIS_OK = """(regexp_full_match(json_extract_string(obj, '$.{f}'), '-?[0-9]+')
        AND json_type(obj, '$.{f}') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
        AND TRY_CAST(json_extract_string(obj, '$.{f}') AS BIGINT) BETWEEN -62135596800000 AND 253402300799999)"""

_MILLIS_VALUE = """CASE WHEN {ok} THEN make_timestamptz(TRY_CAST(json_extract_string(obj, '$.{f}') AS BIGINT) * 1000) END"""

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

_DATE_ISO_OK = (f"(json_type(obj, '$.date') = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$.date'), '{_ISO}') "
                "AND TRY_CAST(json_extract_string(obj, '$.date') AS TIMESTAMPTZ) IS NOT NULL)")


def payload_sql(topic: str, fields: dict, name: str) -> str:
    """A CTE ``name`` of distinct records of ``topic`` with ``ok`` and typed fields."""
    checks, values = [], []
    for f, kind in fields.items():
        if kind == "int":
            checks.append(_INT_OK.format(f=f))
            values.append(f"{_INT_VALUE.format(f=f)} AS \"{f}\"")
        elif kind == "text":
            values.append(f"json_extract_string(obj, '$.{f}') AS \"{f}\"")
        elif kind == "millis":
            ok = _MILLIS_OK.format(f=f)
            checks.append(f"(json_type(obj, '$.{f}') IS NULL OR json_type(obj, '$.{f}') = 'NULL' OR {ok})")
            values.append(f"{_MILLIS_VALUE.format(ok=ok, f=f)} AS \"{f}\"")
        elif kind == "date":
            ok = _MILLIS_OK.format(f=f)
            checks.append(f"(json_type(obj, '$.{f}') IS NULL OR json_type(obj, '$.{f}') = 'NULL' OR {ok} OR {_DATE_ISO_OK})")
            values.append(f"COALESCE({_MILLIS_VALUE.format(ok=ok, f=f)}, "
                          f"CASE WHEN {_DATE_ISO_OK} THEN TRY_CAST(json_extract_string(obj, '$.{f}') AS TIMESTAMPTZ) END) AS \"{f}\"")
    allowed = ", ".join(f"'{f}'" for f in fields)
    ok_expr = " AND ".join(["obj IS NOT NULL", "json_type(obj) = 'OBJECT'",
                            f"list_has_all([{allowed}], json_keys(obj))", *checks])
    return f"""{name}_rec AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM topic_log WHERE topic = '{topic}'
), {name}_obj AS (
  SELECT *, regexp_extract(decode(value), '(?s)^[ \\t\\r\\n]*(\\{{.*\\}})', 1) AS raw FROM {name}_rec
), {name}_valid AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS obj FROM {name}_obj
), {name} AS (
  SELECT "partition", "offset", "timestamp", decode(key) AS room_key, decode(value) AS value_text,
         COALESCE({ok_expr}, false) AS ok,
         {", ".join(values)}
  FROM {name}_valid
)"""


CHAT_MESSAGES_CTE = payload_sql(CHAT_TOPIC, CHAT_SPEC, "chat")

_WORDS_CTE = CHAT_MESSAGES_CTE + r""", chat_words AS (
  SELECT "partition", "offset", "timestamp",
         list_filter(regexp_extract_all(lower(content), '[\p{L}\p{N}]+'), lambda w: length(w) > 2) AS ws
  FROM chat WHERE ok
), words AS (
  SELECT "partition", "offset", "timestamp", unnest(range(len(ws))) AS position, unnest(ws) AS word
  FROM chat_words
)"""

_ROOMS_CTE = """rooms AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(key) AS room FROM topic_log WHERE topic = 'dy_danmu'
)"""

_SENDERS_CTE = CHAT_MESSAGES_CTE + """, senders AS (
  SELECT "timestamp", snick AS nickname FROM chat WHERE ok
)"""


def _sliding_sql(source: str, key: str) -> str:
    return f"""panes AS (
  SELECT CAST(floor(epoch_us("timestamp") / 5000000) AS BIGINT) AS pane, {key}, COUNT(*) AS c
  FROM {source} GROUP BY ALL
), sliding AS (
  SELECT make_timestamptz((pane + i) * 5000000) AS window_end, {key}, SUM(c)::BIGINT AS n
  FROM panes, range(1, 13) AS t(i) GROUP BY ALL
)"""


def _top_sql(source: str, key: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY n DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank, {key}, n
FROM {source} QUALIFY rank <= 10"""


def _top_window_sql(key: str) -> str:
    return f"""SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY n DESC, {key} ASC NULLS LAST)
         AS INTEGER) AS rank, {key}, n
FROM sliding QUALIFY rank <= 10"""


CHAT_DECODE_SQL = f"""WITH {CHAT_MESSAGES_CTE}
SELECT "partition", "offset", "timestamp", room_key, uid, snick, content, date, rid FROM chat WHERE ok"""

CHAT_DECODE_REJECTS_SQL = f"""WITH {CHAT_MESSAGES_CTE}
SELECT "partition", "offset", "timestamp", value_text AS value FROM chat WHERE NOT ok"""

CHAT_TOKENS_SQL = f"""WITH {_WORDS_CTE}
SELECT "partition", "offset", "timestamp", CAST(position AS INTEGER) AS position, word FROM words"""

WORD_COUNTS_SQL = f"""WITH {_WORDS_CTE}
SELECT word, COUNT(*) AS n FROM words GROUP BY word"""

TOP_WORDS_SQL = f"""WITH {_WORDS_CTE}, counts AS (SELECT word, COUNT(*) AS n FROM words GROUP BY word)
{_top_sql("counts", "word")}"""

SLIDING_WORD_COUNTS_SQL = f"""WITH {_WORDS_CTE}, {_sliding_sql("words", "word")}
SELECT window_end, word, n FROM sliding"""

TOP_WORDS_WINDOW_SQL = f"""WITH {_WORDS_CTE}, {_sliding_sql("words", "word")}
{_top_window_sql("word")}"""

ROOM_MESSAGE_COUNTS_SQL = f"""WITH {_ROOMS_CTE}
SELECT room, COUNT(*) AS n FROM rooms GROUP BY room"""

TOP_ROOMS_SQL = f"""WITH {_ROOMS_CTE}, counts AS (SELECT room, COUNT(*) AS n FROM rooms GROUP BY room)
{_top_sql("counts", "room")}"""

SLIDING_ROOM_COUNTS_SQL = f"""WITH {_ROOMS_CTE}, {_sliding_sql("rooms", "room")}
SELECT window_end, room, n FROM sliding"""

TOP_ROOMS_WINDOW_SQL = f"""WITH {_ROOMS_CTE}, {_sliding_sql("rooms", "room")}
{_top_window_sql("room")}"""

SENDER_MESSAGE_COUNTS_SQL = f"""WITH {_SENDERS_CTE}
SELECT nickname, COUNT(*) AS n FROM senders GROUP BY nickname"""

TOP_USERS_SQL = f"""WITH {_SENDERS_CTE}, counts AS (SELECT nickname, COUNT(*) AS n FROM senders GROUP BY nickname)
{_top_sql("counts", "nickname")}"""

SLIDING_SENDER_COUNTS_SQL = f"""WITH {_SENDERS_CTE}, {_sliding_sql("senders", "nickname")}
SELECT window_end, nickname, n FROM sliding"""

TOP_USERS_WINDOW_SQL = f"""WITH {_SENDERS_CTE}, {_sliding_sql("senders", "nickname")}
{_top_window_sql("nickname")}"""

SEEN_KEYS_SQL = """SELECT DISTINCT decode(key) AS key FROM topic_log WHERE topic IN ('dy_danmu', 'dy_gift')"""
