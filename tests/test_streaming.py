"""Streams against batch: the same log split into files and replayed, with restarts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from livetally.plans import boards, chat, gifts, records, stations
from livetally.schemas import SPEED
from livetally.sources.log import read_log, read_log_stream
from livetally.sources.tables import read_table
from livetally.streaming import jobs as sjobs
from livetally.streaming.boards import run_until_done
from livetally.streaming.sinks import read_appended, read_current
from livetally.streaming.stations import start_station_speed

FINITE = {"availableNow": True}


def split_log(src: str, dest: str, parts: int) -> list[str]:
    """Write the stored log as ``parts`` files in table order; returns their paths."""
    import os
    os.makedirs(dest, exist_ok=True)
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/topic_log-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))  # file streams read in this order
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def log_parts(tmp_path_factory):
    """The odd log in four files, in a folder of its own."""
    folder = str(tmp_path_factory.mktemp("log"))
    split_log(f"{data_dir('odd')}/topic_log.parquet", folder, 4)
    return folder


def _stream(spark, folder, per_trigger=None):
    return read_log_stream(spark, folder, max_files_per_trigger=per_trigger, file_glob="topic_log*.parquet")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_all_time_boards_equal_batch(spark, log_parts, scratch):
    log = read_log(spark, f"{data_dir('odd')}/topic_log.parquet")
    cases = [(sjobs.word_items, "word", chat.top_words(log)),
             (sjobs.room_items, "room", chat.top_rooms(log)),
             (sjobs.sender_items, "nickname", chat.top_users(log))]
    for i, (items_fn, key, batch) in enumerate(cases):
        out, cp = f"{scratch}/out{i}", f"{scratch}/cp{i}"
        q = sjobs.start_top(items_fn(_stream(spark, log_parts, 1)), key, out=out, checkpoint=cp, trigger=FINITE)
        run_until_done([q])
        got = read_current(spark, out).select("rank", key, "n")
        assert _rows(got) == _rows(batch)


def test_restart_resumes_without_loss_or_double_counting(spark, tmp_path, scratch):
    folder = str(tmp_path / "log")
    paths = split_log(f"{data_dir('odd')}/topic_log.parquet", folder, 4)
    hidden = [p + ".later" for p in paths[2:]]
    import os
    for p, h in zip(paths[2:], hidden):
        os.rename(p, h)
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    run_until_done([sjobs.start_top(sjobs.room_items(_stream(spark, folder, 1)), "room", out=out,
                                    checkpoint=cp, trigger=FINITE)])
    first = {r.room: r.n for r in read_current(spark, out).collect()}
    for p, h in zip(paths[2:], hidden):
        os.rename(h, p)
    run_until_done([sjobs.start_top(sjobs.room_items(_stream(spark, folder, 1)), "room", out=out,
                                    checkpoint=cp, trigger=FINITE)])
    got = read_current(spark, out).select("rank", "room", "n")
    want = chat.top_rooms(read_log(spark, f"{data_dir('odd')}/topic_log.parquet"))
    assert _rows(got) == _rows(want)
    assert sum(first.values()) < sum(r.n for r in got.collect())


def test_gift_streams_equal_batch(spark, log_parts, scratch):
    folder = data_dir("odd")
    log = read_log(spark, f"{folder}/topic_log.parquet")
    stored = read_table(spark, folder, "gift_dictionary")
    dictionary = sjobs.dictionary_snapshot(spark, stored, f"{scratch}/dict")
    run_until_done([
        sjobs.start_gifts_by_room(_stream(spark, log_parts, 1), dictionary, out=f"{scratch}/rooms",
                                  checkpoint=f"{scratch}/cp1", trigger=FINITE),
        sjobs.start_gift_totals(_stream(spark, log_parts, 1), dictionary, out=f"{scratch}/totals",
                                checkpoint=f"{scratch}/cp2", trigger=FINITE)])
    totals = read_current(spark, f"{scratch}/totals").select("gift_name", "n")
    assert _rows(totals) == _rows(gifts.gift_totals(log, stored))
    by_room = sjobs.read_gifts_by_room(spark, f"{scratch}/rooms").select("rid", F.to_json("gifts").alias("g"))
    want = gifts.gifts_by_room(log, stored).select("rid", F.to_json("gifts").alias("g"))
    assert _rows(by_room) == _rows(want)


def test_window_stream_never_exceeds_batch(spark, log_parts, scratch):
    log = read_log(spark, f"{data_dir('odd')}/topic_log.parquet")
    out, cp = f"{scratch}/win", f"{scratch}/wcp"
    run_until_done([sjobs.start_sliding_counts(sjobs.room_items(_stream(spark, log_parts, 1), delay="0 seconds"), "room",
                                               out=out, checkpoint=cp, trigger=FINITE)])
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("window_end", T.TimestampType()),
                           T.StructField("room", T.StringType()), T.StructField("n", T.LongType())])
    got = read_appended(spark, out, schema)
    batch = chat.sliding_room_counts(log)
    cond = (F.col("s.window_end") == F.col("b.window_end")) & F.col("s.room").eqNullSafe(F.col("b.room"))
    joined = got.alias("s").join(batch.alias("b"), cond, "left")
    assert joined.where("b.n IS NULL OR s.n > b.n").count() == 0
    # each window is appended once
    assert got.groupBy("window_end", "room").count().where("count > 1").count() == 0
    assert joined.count() == got.count()
    # most windows are complete: late rows are about one percent
    exact = joined.where("s.n = b.n").count()
    assert exact >= 0.9 * got.count()


def test_staging_and_merge_are_exactly_once(spark, log_parts, scratch):
    log = read_log(spark, f"{data_dir('odd')}/topic_log.parquet")
    q = sjobs.start_chat_staging(_stream(spark, log_parts, 1), staging=f"{scratch}/st", quarantine=f"{scratch}/q",
                                 checkpoint=f"{scratch}/cp", trigger=FINITE)
    m = sjobs.start_record_merge(_stream(spark, log_parts, 2), target=f"{scratch}/rec",
                                 checkpoint=f"{scratch}/cp2", trigger=FINITE)
    run_until_done([q, m])
    from livetally.schemas import CHAT_DECODED, REJECTED
    staged = read_appended(spark, f"{scratch}/st", CHAT_DECODED)
    assert _rows(staged) == _rows(chat.chat_decode(log))
    assert _rows(read_appended(spark, f"{scratch}/q", REJECTED)) == _rows(chat.chat_decode_rejects(log))
    merged = records.read_records(spark, f"{scratch}/rec")
    assert _rows(merged) == _rows(log.distinct())
    # merging the whole log again, or half of it, changes nothing
    records.merge_records(spark, log, f"{scratch}/rec")
    records.merge_records(spark, log.where("offset % 2 = 0"), f"{scratch}/rec")
    assert _rows(records.read_records(spark, f"{scratch}/rec")) == _rows(log.distinct())


def test_offset_audit_laws(spark, tmp_path, scratch):
    # offsets rise in table order here (the odd tables are shuffled on purpose)
    src = f"{data_dir('sf0.001')}/topic_log.parquet"
    folder = str(tmp_path / "ordered")
    split_log(src, folder, 4)
    log = read_log(spark, src).distinct()
    q = sjobs.start_offset_audit(_stream(spark, folder, 1), out=f"{scratch}/audit",
                                 checkpoint=f"{scratch}/cp", trigger=FINITE)
    run_until_done([q])
    from livetally.schemas import OFFSET_RANGE
    audit = read_appended(spark, f"{scratch}/audit", OFFSET_RANGE).orderBy("batch_id").collect()
    per = {}
    for r in audit:
        per.setdefault((r.topic, r.partition), []).append(r)
    truth = {(r.topic, r.partition): r for r in
             log.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                                   F.count("*").alias("n")).collect()}
    assert set(per) == set(truth)
    for key, rows in per.items():
        assert rows[0].from_offset == truth[key].lo
        assert rows[-1].until_offset == truth[key].hi + 1
        assert sum(r.records for r in rows) == truth[key].n
    by_batch = {}
    for r in audit:
        by_batch.setdefault(r.batch_id, []).append(r)
    for rows in by_batch.values():
        assert all(r.batch_records == sum(x.records for x in rows) for r in rows)


def test_live_boards_match_batch_snapshots(spark, log_parts, scratch):
    folder = data_dir("odd")
    log = read_log(spark, f"{folder}/topic_log.parquet")
    stored = read_table(spark, folder, "gift_dictionary")
    qs = sjobs.start_live_boards(spark, _stream(spark, log_parts, 2), stored, out=f"{scratch}/boards",
                                 checkpoint=f"{scratch}/cp", trigger=FINITE)
    run_until_done(qs)
    live = {r.board: r for r in sjobs.read_boards(spark, f"{scratch}/boards").collect()}
    batch = {r.board: r for r in boards.board_snapshots(log, stored).collect()}
    assert set(live) == set(batch)
    for name in [boards.WORDS, boards.ROOMS, boards.USERS, boards.GIFTS_BY_ROOM, boards.GIFTS_BY_GIFT,
                 boards.GIFT_TOTALS]:
        import json
        assert json.loads(live[name].value) == json.loads(batch[name].value), name


def test_station_stream_equals_batch_when_in_order(spark, tmp_path, scratch):
    import pandas as pd
    src = pq.read_table(f"{data_dir('sf0.001')}/station_log.parquet").to_pandas()
    ok = src[src["read_at"].str.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
             & src["position"].str.match(r"^[+-]?\d+(\.\d+)?$").fillna(False)]
    ordered = ok.assign(p=ok["position"].astype(float)).sort_values(["read_at", "p"]).drop(columns="p")
    # arrival order follows reading order in this replay
    ordered = ordered.assign(arrived=pd.to_datetime(ordered["read_at"], utc=True).astype("datetime64[us, UTC]"))
    folder = tmp_path / "stations"
    folder.mkdir()
    pq.write_table(__import__("pyarrow").Table.from_pandas(ordered, preserve_index=False),
                   str(folder / "station_log.parquet"))
    from livetally.schemas import STATION_RAW
    raw = spark.readStream.schema(STATION_RAW).parquet(str(folder))
    qs = start_station_speed(raw, out=f"{scratch}/sp", quarantine=f"{scratch}/rej", checkpoint=f"{scratch}/cp",
                             trigger=FINITE)
    run_until_done(qs)
    got = read_appended(spark, f"{scratch}/sp", SPEED)
    batch_raw = spark.read.schema(STATION_RAW).parquet(str(folder))
    want = stations.station_speed(stations.parse_readings(batch_raw)[0], reset_clock=stations.DAILY_RESET)

    def norm(df):
        return Counter((r.vehicle, r.read_at, r.position_m, round(r.distance_km, 9), round(r.hours, 9),
                        None if r.speed_kmh is None else round(r.speed_kmh, 6)) for r in df.collect())
    assert norm(got) == norm(want)


def test_all_time_board_with_bounded_dedupe_state(spark, tmp_path, scratch):
    # copies here arrive soon after the first copy, so a one-hour horizon finds them all
    src = f"{data_dir('sf0.001')}/topic_log.parquet"
    folder = str(tmp_path / "ordered")
    split_log(src, folder, 4)
    q = sjobs.start_top(sjobs.room_items(_stream(spark, folder, 1), horizon="1 hour"), "room",
                        out=f"{scratch}/out", checkpoint=f"{scratch}/cp", trigger=FINITE)
    run_until_done([q])
    got = read_current(spark, f"{scratch}/out").select("rank", "room", "n")
    assert _rows(got) == _rows(chat.top_rooms(read_log(spark, src)))


def test_live_boards_keep_running_and_resume(spark, tmp_path, scratch):
    import json
    import os
    import time
    src = f"{data_dir('sf0.001')}/topic_log.parquet"
    folder = str(tmp_path / "live")
    paths = split_log(src, folder, 3)
    os.rename(paths[2], paths[2] + ".later")
    stored = read_table(spark, data_dir("sf0.001"), "gift_dictionary")
    out, cp = f"{scratch}/boards", f"{scratch}/cp"
    # a continuously running job over the first two files, stopped after it caught up
    qs = sjobs.start_live_boards(spark, _stream(spark, folder, 1), stored, out=out, checkpoint=cp,
                                 trigger={"processingTime": "1 second"})
    deadline = time.time() + 120
    while time.time() < deadline:
        if all(not q.status["isDataAvailable"] and q.lastProgress is not None for q in qs):
            time.sleep(3)
            if all(not q.status["isDataAvailable"] for q in qs):
                break
        time.sleep(1)
    for q in qs:
        q.stop()
    # more traffic arrives; the restarted job resumes from its checkpoints
    os.rename(paths[2] + ".later", paths[2])
    run_until_done(sjobs.start_live_boards(spark, _stream(spark, folder, 1), stored, out=out, checkpoint=cp,
                                           trigger=FINITE))
    live = {r.board: json.loads(r.value) for r in sjobs.read_boards(spark, out).collect()}
    batch = {r.board: json.loads(r.value) for r in boards.board_snapshots(read_log(spark, src), stored).collect()}
    for name in [boards.WORDS, boards.ROOMS, boards.USERS, boards.GIFTS_BY_ROOM, boards.GIFTS_BY_GIFT,
                 boards.GIFT_TOTALS]:
        assert live[name] == batch[name], name


def test_station_stream_resumes_after_stop(spark, tmp_path, scratch):
    import pandas as pd
    import pyarrow as pa
    src = pq.read_table(f"{data_dir('sf0.001')}/station_log.parquet").to_pandas()
    ok = src[src["read_at"].str.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
             & src["position"].str.match(r"^[+-]?\d+(\.\d+)?$").fillna(False)]
    ordered = ok.assign(p=ok["position"].astype(float)).sort_values(["read_at", "p"]).drop(columns="p")
    ordered = ordered.assign(arrived=pd.to_datetime(ordered["read_at"], utc=True).astype("datetime64[us, UTC]"))
    half = len(ordered) // 2
    folder = tmp_path / "stations"
    folder.mkdir()
    from livetally.schemas import STATION_RAW

    def run():
        raw = spark.readStream.schema(STATION_RAW).parquet(str(folder))
        run_until_done(start_station_speed(raw, out=f"{scratch}/sp", quarantine=f"{scratch}/rej",
                                           checkpoint=f"{scratch}/cp", trigger=FINITE))

    pq.write_table(pa.Table.from_pandas(ordered.iloc[:half], preserve_index=False), str(folder / "part-0.parquet"))
    run()
    pq.write_table(pa.Table.from_pandas(ordered.iloc[half:], preserve_index=False), str(folder / "part-1.parquet"))
    run()
    got = read_appended(spark, f"{scratch}/sp", SPEED)
    batch_raw = spark.read.schema(STATION_RAW).parquet(str(folder))
    want = stations.station_speed(stations.parse_readings(batch_raw)[0], reset_clock=stations.DAILY_RESET)
    assert Counter((r.vehicle, r.read_at, r.position_m) for r in got.collect()) == \
        Counter((r.vehicle, r.read_at, r.position_m) for r in want.collect())


def test_offset_audit_resumes_after_last_committed_batch(spark, tmp_path, scratch):
    import os
    src = f"{data_dir('sf0.001')}/topic_log.parquet"
    folder = str(tmp_path / "ordered")
    paths = split_log(src, folder, 4)
    for p in paths[2:]:
        os.rename(p, p + ".later")
    from livetally.schemas import OFFSET_RANGE

    def run():
        run_until_done([sjobs.start_offset_audit(_stream(spark, folder, 1), out=f"{scratch}/audit",
                                                 checkpoint=f"{scratch}/cp", trigger=FINITE)])

    run()
    for p in paths[2:]:
        os.rename(p + ".later", p)
    run()
    audit = read_appended(spark, f"{scratch}/audit", OFFSET_RANGE).orderBy("batch_id").collect()
    assert sorted({r.batch_id for r in audit}) == list(range(4))
    per = {}
    for r in audit:
        per.setdefault((r.topic, r.partition), []).append(r)
    for rows in per.values():
        for a, b in zip(rows, rows[1:]):
            assert a.until_offset <= b.from_offset
    distinct = read_log(spark, src).select("topic", "partition", "offset").distinct().count()
    assert sum(r.records for r in audit) == distinct


def test_live_window_boards_equal_batch_without_late_records(spark, tmp_path, scratch):
    # one micro-batch: the watermark moves only between batches, so no record is late here
    import json
    src = f"{data_dir('sf0.001')}/topic_log.parquet"
    folder = str(tmp_path / "one")
    split_log(src, folder, 1)
    stored = read_table(spark, data_dir("sf0.001"), "gift_dictionary")
    run_until_done(sjobs.start_live_boards(spark, _stream(spark, folder), stored, out=f"{scratch}/b",
                                           checkpoint=f"{scratch}/cp", trigger=FINITE))
    live = {r.board: r for r in sjobs.read_boards(spark, f"{scratch}/b").collect()}
    batch = {r.board: r for r in boards.board_snapshots(read_log(spark, src), stored).collect()}
    for name in (boards.WORDS_WINDOW, boards.ROOMS_WINDOW, boards.USERS_WINDOW):
        assert live[name].window_end == batch[name].window_end, name
        assert json.loads(live[name].value) == json.loads(batch[name].value), name
