"""Declared schemas of every record the jobs read or write. Nothing is inferred from data."""

from pyspark.sql import types as T

# The log envelope: one record of a partitioned message log, as a Kafka source exposes it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# Topic names of the live-stream application.
CHAT_TOPIC = "dy_danmu"
GIFT_TOPIC = "dy_gift"
BOARD_TOPIC = "dy_boards"

# Payload fields of a chat message and a gift event, in published order.
CHAT_FIELDS = ["uid", "snick", "content", "date", "rid"]
GIFT_FIELDS = ["uid", "gid", "nickName", "giftName", "rid", "bid", "sid", "time", "giftType"]

CHAT_DECODED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("room_key", T.StringType()),
    T.StructField("uid", T.IntegerType()),
    T.StructField("snick", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("rid", T.IntegerType()),
])

REJECTED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SCHOOL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("number", T.LongType()),
    T.StructField("schoolName", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("schoolnature", T.StringType()),
    T.StructField("guanwang", T.StringType()),
])

SCHOOL_COLUMNS = [f.name for f in SCHOOL.fields]

USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

STATION_RAW = T.StructType([
    T.StructField("vehicle", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("read_at", T.StringType()),
    T.StructField("arrived", T.TimestampType()),
])

READING = T.StructType([
    T.StructField("vehicle", T.StringType()),
    T.StructField("position_m", T.DoubleType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("arrived", T.TimestampType()),
])

SPEED = T.StructType([
    T.StructField("vehicle", T.StringType()),
    T.StructField("read_at", T.TimestampType()),
    T.StructField("position_m", T.DoubleType()),
    T.StructField("distance_km", T.DoubleType()),
    T.StructField("hours", T.DoubleType()),
    T.StructField("speed_kmh", T.DoubleType()),
])

START_OFFSETS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

BOARD_SNAPSHOT = T.StructType([
    T.StructField("board", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("window_end", T.TimestampType()),
])

OFFSET_RANGE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("batch_records", T.LongType()),
])

# Deduplicated, decoded records staged once for the live boards.
STAGED_CHAT = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("room_key", T.StringType()),
    T.StructField("snick", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("decoded", T.BooleanType()),
])

STAGED_GIFT = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("gid", T.IntegerType()),
    T.StructField("nickName", T.StringType()),
    T.StructField("rid", T.IntegerType()),
    T.StructField("decoded", T.BooleanType()),
])

GIFT_DICTIONARY = T.StructType([
    T.StructField("redis_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("saved_at", T.TimestampType()),
])

SEGMENT_WORDS = T.StructType([T.StructField("word", T.StringType())])

USER_LINES = T.StructType([T.StructField("line", T.StringType())])

# Daily totals of a room. Partitioned by day.
ROOM_DAY = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("rid", T.IntegerType()),
    T.StructField("messages", T.LongType()),
    T.StructField("chatters", T.LongType()),
    T.StructField("gifts", T.LongType()),
    T.StructField("givers", T.LongType()),
])

# Records that show an account's nickname. Partitioned by bucket.
NAME_SEEN = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("uid", T.IntegerType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("bucket", T.IntegerType()),
])

NAME_HISTORY = T.StructType([
    T.StructField("uid", T.IntegerType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("nickname", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    T.StructField("records", T.LongType()),
])

# Chat messages with a mark on those that flood a room. Partitioned by flood.
FLOOD_MARKED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("rid", T.IntegerType()),
    T.StructField("content", T.StringType()),
    T.StructField("repeats", T.LongType()),
    T.StructField("flood", T.BooleanType()),
])

# A day on which an account was active in a room. Partitioned by day.
ACTIVE_DAY = T.StructType([
    T.StructField("rid", T.IntegerType()),
    T.StructField("uid", T.IntegerType()),
    T.StructField("day", T.DateType()),
])

RETENTION = T.StructType([
    T.StructField("rid", T.IntegerType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("days_later", T.IntegerType()),
    T.StructField("accounts", T.LongType()),
])
