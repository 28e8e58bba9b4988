import json
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

import bruteforce as bf
from conftest import data_dir
from livetally import entrypoints as jobs
from livetally.functions.tokens import longest_match, segment_column
from livetally.operators.ranking import approx_top_k
from livetally.plans import boards, chat, gifts, stations
from livetally.sources.log import read_log
from livetally.sources.tables import read_table


def _log(spark, name="odd"):
    return read_log(spark, f"{data_dir(name)}/topic_log.parquet")


@pytest.mark.parametrize("eps", [0.0, 0.0005, 0.01, 0.05])
def test_approx_top_words_within_bounds(spark, eps):
    path = f"{data_dir('odd')}/topic_log.parquet"
    truth = bf.word_counts(path)
    total = sum(truth.values())
    got = chat.top_words_approx(_log(spark), eps=eps).collect()
    assert [r.rank for r in got] == list(range(1, min(10, len(truth)) + 1))
    for r in got:
        assert abs(r.n - truth[r.word]) <= eps * total
    tenth = sorted(truth.values(), reverse=True)[9]
    returned = {r.word for r in got}
    for word, c in truth.items():
        if c > tenth + 2 * eps * total:
            assert word in returned
    if eps == 0:
        assert [(r.word, r.n) for r in got] == bf.top(truth, 10)


def test_approx_summary_is_bounded_per_task(spark):
    # made-up stream of many distinct items plus a few heavy ones
    rows = [Row(item=f"rare{i}") for i in range(5000)] + [Row(item="hot")] * 3000 + [Row(item=None)] * 900
    df = spark.createDataFrame(rows).repartition(4)
    got = {r.item: r.n for r in approx_top_k(df, "item", k=3, eps=0.01).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= 0.01 * len(rows)
    assert None in got and abs(got[None] - 900) <= 0.01 * len(rows)


def test_board_snapshot_shapes_and_expansion(spark):
    folder = data_dir("odd")
    log, stored = _log(spark), read_table(spark, folder, "gift_dictionary")
    snaps = {r.board: r for r in boards.board_snapshots(log, stored).collect()}
    assert set(snaps) == {boards.WORDS_WINDOW, boards.WORDS, boards.ROOMS_WINDOW, boards.ROOMS,
                          boards.USERS_WINDOW, boards.USERS, boards.GIFTS_BY_ROOM, boards.GIFTS_BY_GIFT,
                          boards.GIFT_TOTALS}
    words = json.loads(snaps[boards.WORDS].value)
    top = chat.top_words(log).collect()
    assert words == [{"_1": r.word, "_2": r.n} for r in top]
    rooms = json.loads(snaps[boards.ROOMS].value)
    assert any(e["_1"] is None for e in rooms) or all("_1" in e for e in rooms)
    by_room = json.loads(snaps[boards.GIFTS_BY_ROOM].value)
    assert [int(e["rid"]) for e in by_room] == sorted(int(e["rid"]) for e in by_room)
    assert set(by_room[0]) == {"rid", "gifts"} and set(by_room[0]["gifts"][0]) == {"giftName", "number"}
    by_gift = json.loads(snaps[boards.GIFTS_BY_GIFT].value)
    assert [e["rid"] for e in by_gift] == sorted(e["rid"] for e in by_gift)
    assert all(len(e["gifts"]) <= 20 for e in by_gift)
    totals = json.loads(snaps[boards.GIFT_TOTALS].value)
    assert sum(e["_2"] for e in totals) == gifts.gift_decode(log).count()
    max_ts = chat.chat_records(log).agg(F.max("timestamp")).first()[0]
    for name, fn, key in ((boards.WORDS_WINDOW, chat.top_words_window, "word"),
                          (boards.ROOMS_WINDOW, chat.top_rooms_window, "room"),
                          (boards.USERS_WINDOW, chat.top_users_window, "nickname")):
        ranked = fn(log).where(F.col("window_end") <= F.lit(max_ts))
        newest = ranked.agg(F.max("window_end")).first()[0]
        want = [{"_1": r[key], "_2": r.n} for r in ranked.where(F.col("window_end") == F.lit(newest))
                .orderBy("rank").collect()]
        assert snaps[name].window_end == newest
        assert json.loads(snaps[name].value) == want, name
    assert snaps[boards.WORDS].window_end is None
    # expanding the word board gives back the top words, pos = rank - 1
    expanded = boards.json_array_expand(boards.board_snapshots(log, stored)
                                        .where(F.col("board") == boards.WORDS))
    assert [(r.pos, r.item, r.n) for r in expanded.orderBy("pos").collect()] == \
        [(r.rank - 1, r.word, r.n) for r in top]


def test_json_array_expand_edge_values(spark):
    # made-up board values: a lone object, a broken value, absent fields
    df = spark.createDataFrame([("a", '{"_1":"x","_2":3}'), ("b", "[{bad"), ("c", '[{"_1":"y"},{"_2":2}]')],
                               "board string, value string")
    got = sorted(tuple(r) for r in boards.json_array_expand(df).collect())
    assert got == [("a", 0, "x", 3), ("c", 0, "y", None), ("c", 1, None, 2)]


def test_longest_match_segmentation():
    words = frozenset(["主播", "火箭", "超级火箭"])
    assert longest_match("主播送了超级火箭", words, 4) == ["主播", "送了", "超级火箭"]
    assert longest_match("送了", words, 4) == ["送了"]
    assert longest_match("火箭火箭", words, 4) == ["火箭", "火箭"]


def test_dictionary_tokens(spark):
    # made-up word list and chat messages
    dictionary = spark.createDataFrame([(" 主播 ",), ("火箭",), ("超级火箭",), ("",), ("火箭",)], "word string")
    seg = segment_column(spark, dictionary)
    df = spark.createDataFrame([("主播送了超级火箭 GO 666 Nice nice",), (None,), ("abc中文def",)], "content string")
    got = [r.w for r in df.select(seg(F.col("content")).alias("w")).collect()]
    assert got[0] == ["超级火箭", "666", "nice", "nice"]
    assert got[1] is None
    assert got[2] == ["abc", "def"]


def test_dictionary_tokens_without_dictionary_split_only_scripts(spark):
    # a made-up chat message and an empty word list
    empty = spark.createDataFrame([], "word string")
    seg = segment_column(spark, empty)
    df = spark.createDataFrame([("abc中文字def 超级火箭",)], "content string")
    assert df.select(seg(F.col("content")).alias("w")).first().w == ["abc", "中文字", "def", "超级火箭"]


def test_gift_dictionary_rules(spark):
    # made-up stored dictionary rows: an older copy, a repeated member, a non-string value
    stored = spark.createDataFrame([
        ("gift_info", '{"1":"old"}', "2026-01-01 00:00:00"),
        ("gift_info", '{"1":"a","2":" b","1":"c","3":7,"4":""}', "2026-02-01 00:00:00"),
        ("other", '{"9":"z"}', "2026-03-01 00:00:00"),
    ], "redis_key string, payload string, saved_at string").withColumn("saved_at", F.to_timestamp("saved_at"))
    got = {r.gid: r.gift_name for r in gifts.gift_dictionary_load(stored).collect()}
    assert got == {"1": "c", "2": " b", "3": "7", "4": ""}
    empty = stored.where("redis_key = 'missing'")
    assert gifts.gift_dictionary_load(empty).count() == 0


def test_station_parse_rules(spark):
    # made-up readings
    raw = spark.createDataFrame([
        ("v", "12.5", "2026-11-06 05:00:00"), ("v", "", "2026-11-06 05:00:00"), ("v", "n/a", "2026-11-06 05:00:00"),
        ("v", "1", "2026/11/06 05:00:00"), (None, "1", "2026-11-06 05:00:00"), ("v", "-3", "2026-11-06 23:59:59"),
        ("v", "1 ", "2026-11-06 05:00:00"), ("v", "1", "2026-02-30 05:00:00"), ("v", ".5", "2026-11-06 05:00:00"),
    ], "vehicle string, position string, read_at string").withColumn("arrived", F.current_timestamp())
    ok, bad = stations.parse_readings(raw)
    assert sorted((r.position_m, str(r.read_at)) for r in ok.collect()) == \
        [(-3.0, "2026-11-06 23:59:59"), (12.5, "2026-11-06 05:00:00")]
    assert bad.count() == 7


def test_speed_examples(spark):
    # made-up readings: 0 m at 0 s, 30 km at 30 min, 75 km at 90 min
    rows = [("bus", 0.0, "2026-11-06 10:00:00"), ("bus", 30000.0, "2026-11-06 10:30:00"),
            ("bus", 75000.0, "2026-11-06 11:30:00"), ("bus", 75000.0, "2026-11-06 11:30:00"),
            ("bus", 75010.0, "2026-11-06 11:30:00")]
    df = spark.createDataFrame(rows, "vehicle string, position_m double, read_at string") \
        .withColumn("read_at", F.to_timestamp("read_at"))
    got = [(r.distance_km, r.hours, r.speed_kmh) for r in stations.station_speed(df).orderBy("read_at", "position_m").collect()]
    assert got == [(30.0, 0.5, 60.0), (45.0, 1.0, 45.0), (0.01, 0.0, None)]
    reset = spark.createDataFrame([("bus", 0.0, "2026-11-06 11:31:00"), ("bus", 500.0, "2026-11-06 11:33:00")],
                                  "vehicle string, position_m double, read_at string") \
        .withColumn("read_at", F.to_timestamp("read_at"))
    assert stations.station_speed(reset, reset_clock="11:32").count() == 0
    assert stations.station_speed(reset).count() == 1


def test_speed_pairs_across_buckets_for_a_hot_vehicle(spark):
    # made-up: one vehicle with readings every 7 minutes for two days, small buckets
    df = spark.range(0, 400).select(F.lit("hot").alias("vehicle"), (F.col("id") * 100.0).alias("position_m"),
                                    F.timestamp_seconds(F.col("id") * 420 + 1_790_000_000).alias("read_at"))
    got = stations.station_speed(df, bucket_seconds=900)
    assert got.count() == 399
    assert got.agg(F.sum("distance_km")).first()[0] == pytest.approx(39.9)
    daily = stations.station_speed(df, reset_clock="11:32", bucket_seconds=900)
    assert daily.join(got, ["vehicle", "read_at", "position_m"], "left_anti").count() == 0


def test_topic_publish_round_trip(spark):
    got = jobs.topic_publish(spark, data_dir("sf0.001")).collect()
    assert len(got) == 9
    assert len({(r.partition, r.offset) for r in got}) == 9
    assert {r.topic for r in got} == {"dy_boards"}
    assert all(json.loads(r.value.decode()) for r in got)


def test_join_segmentation_equals_broadcast_segmentation(spark):
    from livetally.functions.tokens import segmented_tokens
    # made-up messages around a small word list
    dictionary = spark.createDataFrame([("主播",), ("火箭",), ("超级火箭",), ("超级",)], "word string")
    msgs = spark.createDataFrame([(1, "主播送了超级火箭 GO 666 Nice nice"), (2, None), (3, "abc中文def"),
                                  (4, "送送送主播主播火箭超级火箭火"), (5, "")], "id int, content string")
    small = {r.id: r.tokens for r in segmented_tokens(msgs, dictionary, "content", ["id"]).collect()}
    joined = {r.id: r.tokens for r in segmented_tokens(msgs, dictionary, "content", ["id"], max_bytes=0).collect()}
    assert small[1] == ["超级火箭", "666", "nice", "nice"]
    assert {k: v or [] for k, v in small.items()} == {k: v or [] for k, v in joined.items()}


def test_dictionary_tokens_paths_agree_on_stored_log(spark):
    log = _log(spark, "sf0.001")
    words = read_table(spark, data_dir("sf0.001"), "segment_words")
    a = chat.chat_tokens_dictionary(log, words)
    b = chat.chat_tokens_dictionary(log, words, max_broadcast_bytes=0)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_dictionary_tokens_match_bruteforce(spark):
    folder = data_dir("odd")
    entries = [w.strip() for w in read_table(spark, folder, "segment_words").toPandas()["word"].tolist()]
    vocab = {w for w in entries if w}
    longest = max(len(w) for w in vocab)
    want = Counter()
    for r, d in bf.chat_messages(f"{folder}/topic_log.parquet"):
        for pos, w in enumerate(bf.dictionary_words(d["content"], vocab, longest)):
            want[(r["partition"], r["offset"], pos, w)] += 1
    got = Counter(map(tuple, chat.chat_tokens_dictionary(_log(spark), read_table(spark, folder, "segment_words"))
                      .collect()))
    assert got == want


def test_start_offsets_json(spark):
    from livetally.sources.log import start_offsets_json
    # made-up start offsets, one repeated row
    df = spark.createDataFrame([("dy_danmu", 0, 5), ("dy_danmu", 1, 7), ("dy_gift", 0, 1), ("dy_gift", 0, 1)],
                               "topic string, partition int, offset long")
    assert json.loads(start_offsets_json(df)) == {"dy_danmu": {"0": 5, "1": 7}, "dy_gift": {"0": 1}}


def test_search_index_options():
    from livetally.sources.search import search_index_options
    # made-up cluster address
    opts = search_index_options("es.example", "chat/messages", '{"query":{"match_all":{}}}')
    assert opts["pushdown"] == "true" and opts["es.resource"] == "chat/messages" and opts["es.port"] == "9200"


@pytest.mark.parametrize("board", ["rooms", "users"])
def test_approx_rooms_and_users_within_bounds(spark, board):
    path = f"{data_dir('odd')}/topic_log.parquet"
    truth = bf.room_counts(path) if board == "rooms" else bf.sender_counts(path)
    fn, key = (chat.top_rooms_approx, "room") if board == "rooms" else (chat.top_users_approx, "nickname")
    eps = 0.01
    total = sum(truth.values())
    got = fn(_log(spark), eps=eps).collect()
    assert len(got) == min(10, len(truth))
    for r in got:
        assert abs(r.n - truth[r[key]]) <= eps * total
    tenth = sorted(truth.values(), reverse=True)[9]
    returned = {r[key] for r in got}
    assert all(item in returned for item, c in truth.items() if c > tenth + 2 * eps * total)
    assert [(r[key], r.n) for r in fn(_log(spark), eps=0).collect()] == bf.top(truth, 10)


def test_command_line_lists_every_job(capsys):
    from livetally.__main__ import job_names, main
    names = job_names()
    assert {"top_words", "live_boards_job", "station_speed_job", "board_snapshots"} <= set(names)
    assert "run_database" not in names
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == names
