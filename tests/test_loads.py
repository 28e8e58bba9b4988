"""Warehouse loads that are repeated, split or limited to some days."""

import datetime as dt
from collections import Counter

from conftest import data_dir
from livetally.plans import accounts, rooms
from livetally.sources.log import read_log


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_reloading_a_day_replaces_only_that_day(spark, scratch):
    log = read_log(spark, f"{data_dir('odd')}/topic_log.parquet")
    rooms.load_room_days(log, scratch)
    before = _rows(rooms.read_room_days(spark, scratch))
    day = max(before)[0]
    rooms.load_room_days(log, scratch, [day])
    assert _rows(rooms.read_room_days(spark, scratch)) == before
    # without its records the day loses its rows, and a day never seen gets none
    rooms.load_room_days(log.limit(0), scratch, [day, dt.date(1999, 1, 1)])
    assert _rows(rooms.read_room_days(spark, scratch)) == Counter({r: n for r, n in before.items() if r[0] != day})


def test_name_history_does_not_depend_on_the_order_of_loads(spark, scratch):
    log = read_log(spark, f"{data_dir('odd')}/topic_log.parquet")
    accounts.load_name_history(log, f"{scratch}/once")
    for part in (2, 0, 1, 0):
        accounts.load_name_history(log.where(f"offset % 3 = {part}"), f"{scratch}/parts")
    assert _rows(accounts.read_name_history(spark, f"{scratch}/parts")) == _rows(accounts.read_name_history(spark, f"{scratch}/once"))


def test_name_history_starts_a_new_row_for_a_name_taken_up_again(spark):
    # made-up nicknames, across the turn of an hour
    t = dt.datetime(2026, 1, 1, 9, 59, tzinfo=dt.timezone.utc)
    rows = [(t + dt.timedelta(seconds=40 * i), "dy_danmu", 0, i, 7, name) for i, name in enumerate("aabba")]
    seen = spark.createDataFrame(rows, "timestamp timestamp, topic string, partition int, offset long, uid int, nickname string")
    found = accounts.name_history(seen).orderBy("version").collect()
    assert [(r.version, r.nickname, r.records) for r in found] == [(1, "a", 2), (2, "b", 2), (3, "a", 1)]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]
