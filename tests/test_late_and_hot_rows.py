"""Loads in parts, texts sent all day, borders of Chinese text and gaps between readings."""

import datetime as dt
import json

from conftest import data_dir
from livetally.plans import floods, retention, stations
from livetally.schemas import CHAT_TOPIC, ENVELOPE
from livetally.sources.log import read_log

START = dt.datetime(2026, 11, 6, tzinfo=dt.timezone.utc)


def chat_log(spark, messages):
    """Log records of made-up chat messages: (seconds after START, room, text)."""
    rows = [(b"1", json.dumps({"uid": 5, "snick": "a", "content": text, "date": 0, "rid": room}).encode(), CHAT_TOPIC, 0, i,
             START + dt.timedelta(seconds=at)) for i, (at, room, text) in enumerate(messages)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_retention_is_the_same_however_the_log_is_loaded(spark, scratch):
    log = read_log(spark, f"{data_dir('odd')}/topic_log.parquet")
    parts = [log.where(f"pmod(offset, 3) = {i}") for i in range(3)]
    for part in (parts[2], parts[0].limit(0), parts[0], parts[2], parts[1]):
        retention.load_retention(part, scratch)
    once = retention.returning_accounts(retention.active_days(log))
    rows = sorted(retention.read_retention(spark, scratch).collect())
    assert rows == sorted(once.collect()) and rows


def test_an_empty_first_load_gives_an_empty_table(spark, scratch):
    retention.load_retention(chat_log(spark, [(0, 1, "hello")]).limit(0), scratch)
    assert retention.read_retention(spark, scratch).count() == 0


def test_repeats_are_counted_across_spans(spark, scratch):
    times = [0, 0, 0, 59, 60, 61, 119, 119.5, 120, 300, 359.999999, 360]
    messages = [(t, 1, "Hello, WORLD" if i % 2 else "hello world!!") for i, t in enumerate(times)]
    messages += [(60, 2, "hello world"), (60, 1, "world hello"), (60, 1, "ab 12"), (61, 1, "ab 12"), (61, 1, ""), (61, 1, None)]
    floods.separate_floods(chat_log(spark, messages), scratch)
    got = {r.offset: r.repeats for r in floods.read_messages(spark, scratch, True, False).collect()}
    want = [sum(0 <= t - u < 60 for u in times[:i]) for i, t in enumerate(times)]
    assert [got[i] for i in range(len(messages))] == want + [0] * 6
    assert {r.offset for r in floods.read_messages(spark, scratch, True).collect()} == {i for i, n in enumerate(want) if n >= 3}


def test_positions_at_full_minutes(spark):
    def at(clock):
        return dt.datetime.fromisoformat(f"2026-11-06 {clock}+00:00")
    rows = [("a", 0.0, at("06:00:30")), ("a", 100.0, at("06:02:10")), ("a", 100.0, at("06:02:10")), ("a", 500.0, at("06:20:00")),
            ("a", 510.0, at("06:20:00")), ("a", 520.0, at("06:31:00")), ("b", 7.0, at("06:00:00")), ("c", 7.0, at("06:00:01"))]
    readings = spark.createDataFrame(rows, "vehicle string, position_m double, read_at timestamp")
    got = stations.minute_positions(readings).selectExpr("vehicle", "(unix_seconds(minute) - unix_seconds(timestamp'2026-11-06 06:00:00 UTC')) div 60 m", "position_m")
    assert sorted(map(tuple, got.collect())) == [("a", 1, 30.0), ("a", 2, 90.0), ("a", 20, 510.0), ("a", 31, 520.0), ("b", 0, 7.0)]
