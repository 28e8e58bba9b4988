"""Streaming jobs on tables stored as a folder of files, as Spark writes them."""

import json
from datetime import datetime, timedelta, timezone

import pytest

from livetally import entrypoints as jobs
from livetally.schemas import ENVELOPE, GIFT_DICTIONARY, STATION_RAW

START = datetime(2026, 11, 6, tzinfo=timezone.utc)


def records():
    """Chat turns and gifts made up for the test; every tenth record is stored twice."""
    rows = []
    for i in range(60):
        room, sender = str(100 + i % 4), f"viewer{i % 7}"
        if i % 3:
            topic, value = "dy_danmu", {"uid": i, "snick": sender, "content": f"hello word{i % 5}", "date": 1762387200000 + i, "rid": int(room)}
        else:
            topic, value = "dy_gift", {"uid": i, "gid": i % 2 + 1, "nickName": sender, "giftName": "", "rid": int(room), "bid": 1, "sid": 1,
                                       "time": 1762387200000 + i, "giftType": 3}
        row = (room.encode(), json.dumps(value).encode(), topic, i % 2, i, START + timedelta(seconds=i))
        rows += [row] * (1 + (i % 10 == 0))
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(records(), ENVELOPE).repartition(3).write.parquet(f"{path}/topic_log.parquet")
    names = json.dumps({"1": "rose", "2": "rocket"})
    spark.createDataFrame([("gifts", names, START)], GIFT_DICTIONARY).write.parquet(f"{path}/gift_dictionary.parquet")
    return path


def test_live_boards_read_every_file_of_the_log(spark, folder):
    got = {r.board: json.loads(r.value) for r in jobs.live_boards_job(spark, folder).collect()}
    want = {r.board: json.loads(r.value) for r in jobs.board_snapshots(spark, folder).collect()}
    all_time = [board for board in want if "Window" not in board]
    assert len(all_time) >= 6
    assert {board: got[board] for board in all_time} == {board: want[board] for board in all_time}


# Each stream with the batch job that must give the same rows.
STREAMS = {
    "stream_gift_totals": "gift_totals",
    "stream_gifts_by_room": "gifts_by_room",
    "stream_log_record_merge": "log_record_merge",
    "stream_top_rooms": "top_rooms",
    "stream_top_senders_by_gift": "top_senders_by_gift",
    "stream_top_users": "top_users",
    "stream_top_words": "top_words",
}


@pytest.mark.parametrize("stream", STREAMS)
def test_streams_read_every_file_of_the_log(spark, folder, stream):
    got = getattr(jobs, stream)(spark, folder)
    want = getattr(jobs, STREAMS[stream])(spark, folder).select(*got.columns)
    assert want.count() > 0
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_vehicle_speeds_read_every_file_of_the_readings(spark, tmp_path):
    times = [START + timedelta(minutes=i) for i in range(12)]
    readings = [(f"bus-{i % 3}", str(100.0 * i), f"{at:%Y-%m-%d %H:%M:%S}", at) for i, at in enumerate(times)]
    spark.createDataFrame(readings, STATION_RAW).repartition(3).write.parquet(f"{tmp_path}/station_log.parquet")
    got = jobs.station_speed_job(spark, str(tmp_path)).select("vehicle", "position_m").collect()
    # the first reading of each of the three vehicles has no speed yet
    assert sorted(map(tuple, got)) == sorted((vehicle, float(position)) for vehicle, position, _, _ in readings[3:])
