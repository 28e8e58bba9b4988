"""Runnable jobs: each takes a session and the folder holding the stored tables.

These are the functions a scheduler calls; each reads whole tables from ``folder``
(``topic_log``, ``gift_dictionary``, ...), runs one job and returns its result as a
DataFrame. Jobs that write tables or keep streaming checkpoints place them under the
session's ``spark.checkpoint.dir`` in a fresh sub-folder per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from livetally.plans import (accounts, audience, boards, chat, floods, gifts, new_words, periods, retention, rooms, stations,
                             warehouse)
from livetally.plans.records import merge_records, read_records
from livetally.schemas import BOARD_TOPIC, CHAT_DECODED, ENVELOPE, OFFSET_RANGE, SPEED, STATION_RAW, USER
from livetally.session import new_scratch_dir, use_rocksdb_state
from livetally.sinks.topic import as_messages, publish_folder
from livetally.sources.log import read_log_stream
from livetally.sources.tables import read_table, table_path
from livetally.streaming import jobs as sjobs
from livetally.streaming.boards import run_until_done
from livetally.streaming.sinks import read_appended, read_current
from livetally.streaming.stations import start_station_speed


# Buckets of the tables that the school report joins; raise it with their size.
REPORT_BUCKETS = 16


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_log")


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "gift_dictionary")


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table ``name`` in the scratch folder and read back."""
    path = new_scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# --- chat ---------------------------------------------------------------------------

def chat_decode(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_decode(_log(spark, folder))


def chat_decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(chat.chat_decode_rejects(_log(spark, folder)), "chat-quarantine")


def chat_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_tokens(_log(spark, folder))


def chat_tokens_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_tokens_dictionary(_log(spark, folder), read_table(spark, folder, "segment_words"))


def chat_tokens_best_path(spark: SparkSession, folder: str) -> DataFrame:
    return chat.chat_tokens_best_path(_log(spark, folder), read_table(spark, folder, "segment_words"))


def new_word_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return new_words.new_word_candidates(_log(spark, folder), read_table(spark, folder, "segment_words"))


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.word_counts(_log(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_words(_log(spark, folder))


def top_words_approx(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_words_approx(_log(spark, folder))


def sliding_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.sliding_word_counts(_log(spark, folder))


def top_words_window(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_words_window(_log(spark, folder))


def room_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.room_message_counts(_log(spark, folder))


def top_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_rooms(_log(spark, folder))


def top_rooms_approx(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_rooms_approx(_log(spark, folder))


def sliding_room_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.sliding_room_counts(_log(spark, folder))


def top_rooms_window(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_rooms_window(_log(spark, folder))


def room_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return chat.room_activity_sessions(_log(spark, folder))


def sender_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.sender_message_counts(_log(spark, folder))


def top_users(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_users(_log(spark, folder))


def top_users_approx(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_users_approx(_log(spark, folder))


def sliding_sender_counts(spark: SparkSession, folder: str) -> DataFrame:
    return chat.sliding_sender_counts(_log(spark, folder))


def top_users_window(spark: SparkSession, folder: str) -> DataFrame:
    return chat.top_users_window(_log(spark, folder))


def seen_keys(spark: SparkSession, folder: str) -> DataFrame:
    return chat.seen_keys(_log(spark, folder))


# --- gifts ----------------------------------------------------------------------------

def gift_decode(spark: SparkSession, folder: str) -> DataFrame:
    return gifts.gift_decode(_log(spark, folder))


def gift_decode_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _stored(gifts.gift_decode_rejects(_log(spark, folder)), "gift-quarantine")


def gift_dictionary_load(spark: SparkSession, folder: str) -> DataFrame:
    return gifts.gift_dictionary_load(_dictionary(spark, folder))


def gift_enrich(spark: SparkSession, folder: str) -> DataFrame:
    return gifts.gift_enrich(_log(spark, folder), _dictionary(spark, folder))


def room_gift_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gifts.room_gift_counts(_log(spark, folder), _dictionary(spark, folder))


def gifts_by_room(spark: SparkSession, folder: str) -> DataFrame:
    return gifts.gifts_by_room(_log(spark, folder), _dictionary(spark, folder))


def sender_gift_counts(spark: SparkSession, folder: str) -> DataFrame:
    return gifts.sender_gift_counts(_log(spark, folder), _dictionary(spark, folder))


def top_senders_by_gift(spark: SparkSession, folder: str) -> DataFrame:
    return gifts.top_senders_by_gift(_log(spark, folder), _dictionary(spark, folder))


def gift_totals(spark: SparkSession, folder: str) -> DataFrame:
    return gifts.gift_totals(_log(spark, folder), _dictionary(spark, folder))


def gift_chat_response(spark: SparkSession, folder: str) -> DataFrame:
    return rooms.gift_chat_response(_log(spark, folder), _dictionary(spark, folder))


# --- boards ---------------------------------------------------------------------------

def board_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return boards.board_snapshots(_log(spark, folder), _dictionary(spark, folder),
                                  staging_path=new_scratch_dir(spark, "board-staging"))


def json_array_expand(spark: SparkSession, folder: str) -> DataFrame:
    snaps = board_snapshots(spark, folder)
    return boards.json_array_expand(snaps.where(snaps.board.isin(boards.PAIR_BOARDS)))


# --- log records ------------------------------------------------------------------------

def log_record_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole log into a new record table, then merge it again (a no-op)."""
    target = new_scratch_dir(spark, "records")
    merge_records(spark, _log(spark, folder), target)
    merge_records(spark, _log(spark, folder), target)
    return read_records(spark, target)


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the board snapshots as keyed messages to an offline topic folder; read it back."""
    out = new_scratch_dir(spark, "topic")
    snaps = board_snapshots(spark, folder)
    publish_folder(spark, as_messages(snaps, "board", "value"), out, BOARD_TOPIC)
    return read_records(spark, out)


def giver_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return audience.giver_conversion(_log(spark, folder))


def room_audience_flow(spark: SparkSession, folder: str) -> DataFrame:
    return audience.room_audience_flow(_log(spark, folder))


def audience_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log into a new table of how many accounts come back to a room; read it back."""
    table = new_scratch_dir(spark, "retention")
    retention.load_retention(_log(spark, folder), table)
    return retention.read_retention(spark, table)


def chat_flood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write flooding and clean messages to tables of their own; read both back."""
    path = new_scratch_dir(spark, "floods")
    floods.separate_floods(_log(spark, folder), path)
    return floods.read_messages(spark, path, True, False)


def room_daily_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day of the log into a new table of daily room totals; read it back."""
    table = new_scratch_dir(spark, "room-days")
    rooms.load_room_days(_log(spark, folder), table)
    return rooms.read_room_days(spark, table)


def word_period_boards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the words of every day of the log, then answer the week before each day from the summaries."""
    table = new_scratch_dir(spark, "word-days")
    periods.load_word_days(_log(spark, folder), table)
    return periods.period_boards(periods.read_word_days(spark, table))


def account_name_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log into a new table of the accounts' nicknames over time; read it back."""
    table = new_scratch_dir(spark, "account-names")
    accounts.load_name_history(_log(spark, folder), table)
    return accounts.read_name_history(spark, table)


# --- vehicle readings -------------------------------------------------------------------

def _readings(spark: SparkSession, folder: str):
    return stations.parse_readings(read_table(spark, folder, "station_log"))


def fleet_minute_positions(spark: SparkSession, folder: str) -> DataFrame:
    return stations.minute_positions(_readings(spark, folder)[0])


def station_readings_parse(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder)[0]


def station_readings_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder)[1]


def station_speed(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_speed(_readings(spark, folder)[0])


def station_speed_daily_reset(spark: SparkSession, folder: str) -> DataFrame:
    return stations.station_speed(_readings(spark, folder)[0], reset_clock=stations.DAILY_RESET)


# --- warehouse --------------------------------------------------------------------------

def run_database(spark: SparkSession, name: str) -> str:
    """A new, empty catalog database for one run, stored under the scratch root."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{new_scratch_dir(spark, 'warehouse')}'")
    return db


def _catalog_users(spark: SparkSession, folder: str, db: str) -> DataFrame:
    """Register the stored site_users as catalog table ``db.site_users`` and read it from there."""
    spark.catalog.createTable(f"{db}.site_users", path=table_path(folder, "site_users"),
                              source="parquet", schema=USER)
    return spark.table(f"{db}.site_users")


def _schools(spark: SparkSession, folder: str) -> DataFrame:
    """Schools as the database would return them; offline, the stored table stands in."""
    return warehouse.typed_schools(read_table(spark, folder, "schools"))


def user_lines_load_job(spark: SparkSession, folder: str) -> DataFrame:
    lines = warehouse.with_min_partitions(read_table(spark, folder, "user_lines"), 3)
    return warehouse.parse_user_lines(lines)[0]


def user_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    lines = warehouse.with_min_partitions(read_table(spark, folder, "user_lines"), 3)
    return warehouse.parse_user_lines(lines)[1]


def user_export_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the user export into a users table that holds ``site_users``; bad lines go to table ``rejected_lines``."""
    db = run_database(spark, "users")
    warehouse.overwrite_table(read_table(spark, folder, "site_users").select("id", "name"), f"{db}.users")
    names, rejected = warehouse.exported_names(read_table(spark, folder, "user_lines"))
    warehouse.overwrite_table(rejected, f"{db}.rejected_lines")
    return warehouse.merge_users(names, f"{db}.users", new_scratch_dir(spark, "users-merged"))


def school_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _schools(spark, folder)


def user_school_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    db = run_database(spark, "warehouse")
    rows = warehouse.user_school_rows(_catalog_users(spark, folder, db), _schools(spark, folder))
    return warehouse.create_partitioned_table(rows, f"{db}.user_school", "province")


def user_school_parquet_job(spark: SparkSession, folder: str) -> DataFrame:
    db = run_database(spark, "warehouse")
    rows = (warehouse.user_school_rows(_catalog_users(spark, folder, db), _schools(spark, folder))
            .select(*warehouse.USER_SCHOOL_EXPORT_COLUMNS))
    warehouse.overwrite_table(rows, f"{db}.user_school")
    export = new_scratch_dir(spark, "user_school_parquet")
    warehouse.export_parquet(spark.table(f"{db}.user_school"), export)
    return warehouse.register_external_parquet(spark, f"{db}.user_school_parquet", export, rows.schema)


def school_bucketed_write(spark: SparkSession, folder: str) -> DataFrame:
    db = run_database(spark, "warehouse")
    return warehouse.save_bucketed(_schools(spark, folder), f"{db}.school_bucketed", 42,
                                   ["province", "schoolName"], ["number"])


def school_province_report(spark: SparkSession, folder: str) -> DataFrame:
    """Save schools and users so that they join without a shuffle, then report on them."""
    db = run_database(spark, "report")
    schools = warehouse.save_joinable(_schools(spark, folder), f"{db}.schools", "id", REPORT_BUCKETS)
    users = warehouse.save_joinable(read_table(spark, folder, "site_users"), f"{db}.users", "id", REPORT_BUCKETS)
    return warehouse.school_province_report(schools, users)


# --- streaming jobs, run over the stored log until it is consumed -----------------------

FINITE = {"availableNow": True}
WATERMARK_DELAY = "0 seconds"
LOG_FILES = "topic_log*.parquet"


def _log_stream(spark: SparkSession, folder: str) -> DataFrame:
    use_rocksdb_state(spark)
    return read_log_stream(spark, folder, file_glob=LOG_FILES)


def _finish(queries) -> None:
    run_until_done(list(queries) if isinstance(queries, list) else [queries])


def live_boards_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "boards"), new_scratch_dir(spark, "boards-checkpoint")
    _finish(sjobs.start_live_boards(spark, _log_stream(spark, folder), _dictionary(spark, folder),
                                    out=out, checkpoint=cp, trigger=FINITE))
    return sjobs.read_boards(spark, out)


def _stream_top(spark: SparkSession, folder: str, items_fn, key: str, schema) -> DataFrame:
    out, cp = new_scratch_dir(spark, "top"), new_scratch_dir(spark, "top-checkpoint")
    _finish(sjobs.start_top(items_fn(_log_stream(spark, folder)), key, out=out, checkpoint=cp, trigger=FINITE))
    return read_current(spark, out).select(*schema)


def stream_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_top(spark, folder, sjobs.word_items, "word", ["rank", "word", "n"])


def stream_top_rooms(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_top(spark, folder, sjobs.room_items, "room", ["rank", "room", "n"])


def stream_top_users(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_top(spark, folder, sjobs.sender_items, "nickname", ["rank", "nickname", "n"])


def stream_top_senders_by_gift(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "senders"), new_scratch_dir(spark, "senders-checkpoint")
    dictionary = sjobs.dictionary_snapshot(spark, _dictionary(spark, folder), f"{cp}/dictionary")
    items = sjobs.gift_items(_log_stream(spark, folder), dictionary).withColumnRenamed("nickName", "sender")
    _finish(sjobs.start_top(items, "sender", group="gift_name", k=gifts.SENDERS_PER_GIFT, out=out,
                            checkpoint=cp, trigger=FINITE))
    return read_current(spark, out).select("gift_name", "rank", "sender", "n")


def _stream_window(spark: SparkSession, folder: str, items_fn, key: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "window"), new_scratch_dir(spark, "window-checkpoint")
    _finish(sjobs.start_top_window(items_fn(_log_stream(spark, folder), delay=WATERMARK_DELAY), key, out=out,
                                   checkpoint=cp, trigger=FINITE))
    schema = StructType([StructField("window_end", TimestampType()), StructField("rank", IntegerType()),
                         StructField(key, StringType()), StructField("n", LongType())])
    return read_appended(spark, out, schema)


def stream_top_words_window(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_window(spark, folder, sjobs.word_items, "word")


def stream_top_rooms_window(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_window(spark, folder, sjobs.room_items, "room")


def stream_top_users_window(spark: SparkSession, folder: str) -> DataFrame:
    return _stream_window(spark, folder, sjobs.sender_items, "nickname")


def stream_top_senders_window(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "senders-window"), new_scratch_dir(spark, "senders-window-checkpoint")
    names = sjobs.dictionary_snapshot(spark, _dictionary(spark, folder), f"{cp}/dictionary")
    items = sjobs.gift_items(_log_stream(spark, folder), names, delay=WATERMARK_DELAY).withColumnRenamed("nickName", "sender")
    _finish(sjobs.start_top_window(items, "sender", group="gift_name", k=gifts.SENDERS_PER_GIFT, out=out, checkpoint=cp, trigger=FINITE))
    schema = StructType([StructField("window_end", TimestampType()), StructField("gift_name", StringType()),
                         StructField("rank", IntegerType()), StructField("sender", StringType()), StructField("n", LongType())])
    return read_appended(spark, out, schema)


def stream_sliding_room_counts(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "sliding"), new_scratch_dir(spark, "sliding-checkpoint")
    _finish(sjobs.start_sliding_counts(sjobs.room_items(_log_stream(spark, folder), delay=WATERMARK_DELAY), "room",
                                       out=out, checkpoint=cp, trigger=FINITE))
    schema = StructType([StructField("window_end", TimestampType()), StructField("room", StringType()),
                         StructField("n", LongType())])
    return read_appended(spark, out, schema)


def stream_gifts_by_room(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "room-gifts"), new_scratch_dir(spark, "room-gifts-checkpoint")
    dictionary = sjobs.dictionary_snapshot(spark, _dictionary(spark, folder), f"{cp}/dictionary")
    _finish(sjobs.start_gifts_by_room(_log_stream(spark, folder), dictionary, out=out, checkpoint=cp,
                                      trigger=FINITE))
    return sjobs.read_gifts_by_room(spark, out)


def stream_gift_totals(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "gift-totals"), new_scratch_dir(spark, "gift-totals-checkpoint")
    dictionary = sjobs.dictionary_snapshot(spark, _dictionary(spark, folder), f"{cp}/dictionary")
    _finish(sjobs.start_gift_totals(_log_stream(spark, folder), dictionary, out=out, checkpoint=cp,
                                    trigger=FINITE))
    return read_current(spark, out).select("gift_name", "n")


def stream_seen_keys(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "keys"), new_scratch_dir(spark, "keys-checkpoint")
    _finish(sjobs.start_seen_keys(_log_stream(spark, folder), out=out, checkpoint=cp, trigger=FINITE))
    return read_appended(spark, out, StructType([StructField("key", StringType())]))


def stream_chat_staging(spark: SparkSession, folder: str) -> DataFrame:
    staging, quarantine = new_scratch_dir(spark, "staging"), new_scratch_dir(spark, "quarantine")
    cp = new_scratch_dir(spark, "staging-checkpoint")
    _finish(sjobs.start_chat_staging(_log_stream(spark, folder), staging=staging, quarantine=quarantine,
                                     checkpoint=cp, trigger=FINITE))
    return read_appended(spark, staging, CHAT_DECODED)


def stream_log_record_merge(spark: SparkSession, folder: str) -> DataFrame:
    target, cp = new_scratch_dir(spark, "records"), new_scratch_dir(spark, "records-checkpoint")
    _finish(sjobs.start_record_merge(_log_stream(spark, folder), target=target, checkpoint=cp, trigger=FINITE))
    return read_records(spark, target)


def offset_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "audit"), new_scratch_dir(spark, "audit-checkpoint")
    _finish(sjobs.start_offset_audit(_log_stream(spark, folder), out=out, checkpoint=cp, trigger=FINITE))
    return read_appended(spark, out, OFFSET_RANGE)


def offset_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    out, ranges = new_scratch_dir(spark, "replay"), new_scratch_dir(spark, "replay-ranges")
    cp = new_scratch_dir(spark, "replay-checkpoint")
    _finish(sjobs.start_offset_replay(_log_stream(spark, folder), read_table(spark, folder, "replay_offsets"),
                                      out=out, ranges=ranges, checkpoint=cp, trigger=FINITE))
    return read_appended(spark, out, ENVELOPE)


def topic_inspect_job(spark: SparkSession, folder: str) -> DataFrame:
    out, cp = new_scratch_dir(spark, "inspect"), new_scratch_dir(spark, "inspect-checkpoint")
    view = f"log_records_{uuid.uuid4().hex[:8]}"
    _finish(sjobs.start_topic_inspect(spark, _log_stream(spark, folder), out=out, checkpoint=cp, view=view,
                                      trigger=FINITE))
    schema = StructType([StructField(c, StringType()) for c in ["key", "value", "topic", "partition", "offset"]])
    return read_appended(spark, out, schema)


def station_speed_job(spark: SparkSession, folder: str) -> DataFrame:
    out, quarantine = new_scratch_dir(spark, "speeds"), new_scratch_dir(spark, "speed-rejects")
    cp = new_scratch_dir(spark, "speeds-checkpoint")
    use_rocksdb_state(spark)
    raw = spark.readStream.schema(STATION_RAW).parquet(f"{folder.rstrip('/')}/station_log*.parquet")
    _finish(start_station_speed(raw, out=out, quarantine=quarantine, checkpoint=cp, trigger=FINITE))
    return read_appended(spark, out, SPEED)
