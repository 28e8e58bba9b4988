from collections import Counter

import pytest
from pyspark.sql import Row

import bruteforce as bf
from conftest import data_dir
from livetally.functions.decode import CHAT_SPEC, decode_json
from livetally.plans import chat
from livetally.sources.log import read_log

SETS = ["odd", "sf0.001"]


def _log(spark, name):
    return read_log(spark, f"{data_dir(name)}/topic_log.parquet")


def _path(name):
    return f"{data_dir(name)}/topic_log.parquet"


@pytest.mark.parametrize("name", SETS)
def test_decode_matches_bruteforce(spark, name):
    got = {(r.partition, r.offset): r for r in chat.chat_decode(_log(spark, name)).collect()}
    want = {(r["partition"], r["offset"]): d for r, d in bf.chat_messages(_path(name))}
    assert set(got) == set(want)
    for key, d in want.items():
        row = got[key]
        assert (row.uid, row.snick, row.content, row.rid) == (d["uid"], d["snick"], d["content"], d["rid"])
        if d["date"] is None:
            assert row.date is None
        else:
            assert row.date.replace(tzinfo=None) == d["date"].replace(tzinfo=None)


@pytest.mark.parametrize("name", SETS)
def test_decoded_and_rejects_partition_chat_records(spark, name):
    log = _log(spark, name)
    kept = {(r.partition, r.offset) for r in chat.chat_decode(log).select("partition", "offset").collect()}
    rejected = {(r.partition, r.offset) for r in chat.chat_decode_rejects(log).collect()}
    every = {(r["partition"], r["offset"]) for r in bf.records(_path(name), "dy_danmu")}
    assert not kept & rejected
    assert kept | rejected == every


@pytest.mark.parametrize("name", SETS)
def test_word_counts_and_top_words(spark, name):
    log = _log(spark, name)
    want = bf.word_counts(_path(name))
    got = {r.word: r.n for r in chat.word_counts(log).collect()}
    assert got == dict(want)
    top = [(r.rank, r.word, r.n) for r in chat.top_words(log).collect()]
    assert top == [(i + 1, w, n) for i, (w, n) in enumerate(bf.top(want, 10))]


@pytest.mark.parametrize("name", SETS)
def test_rooms_and_users(spark, name):
    log = _log(spark, name)
    rooms = bf.room_counts(_path(name))
    assert {r.room: r.n for r in chat.room_message_counts(log).collect()} == dict(rooms)
    assert [(r.room, r.n) for r in chat.top_rooms(log).collect()] == bf.top(rooms, 10)
    users = bf.sender_counts(_path(name))
    assert {r.nickname: r.n for r in chat.sender_message_counts(log).collect()} == dict(users)
    assert [(r.nickname, r.n) for r in chat.top_users(log).collect()] == bf.top(users, 10)


def test_sliding_counts_match_window_function(spark):
    from pyspark.sql import functions as F
    log = _log(spark, "sf0.001")
    ours = chat.sliding_room_counts(log)
    recs = chat.chat_records(log).select("partition", "offset", "timestamp", "key").distinct()
    ref = (recs.groupBy(F.window("timestamp", "60 seconds", "5 seconds"), F.col("key").cast("string").alias("room"))
           .count().select(F.col("window.end").alias("window_end"), "room", F.col("count").alias("n")))
    assert Counter(map(tuple, ours.collect())) == Counter(map(tuple, ref.collect()))
    # every record falls in exactly 12 windows
    total = ours.agg(F.sum("n")).first()[0]
    assert total == 12 * recs.count()


def test_top_windows_are_cut_per_window(spark):
    from pyspark.sql import functions as F
    log = _log(spark, "sf0.001")
    top = chat.top_words_window(log)
    counts = chat.sliding_word_counts(log)
    per = top.groupBy("window_end").agg(F.max("rank").alias("m"), F.count("*").alias("c"))
    assert per.where("m != c or c > 10").count() == 0
    # windows with fewer than ten words keep them all
    sizes = counts.groupBy("window_end").count().withColumnRenamed("count", "words")
    joined = per.join(sizes, "window_end")
    assert joined.where("c != least(words, 10)").count() == 0


def test_tokens_follow_rules(spark):
    # made-up chat messages
    df = spark.createDataFrame([
        Row(partition=0, offset=1, content="主播送了超级火箭 GO 666 Nice nice"),
        Row(partition=0, offset=2, content=None),
        Row(partition=0, offset=3, content="ＡＢＣ　full　width 😀emoji😀ok Ab"),
        Row(partition=0, offset=4, content="𠀀𠀀𠀀 ab"),  # letters outside the BMP count as one each
    ])
    from livetally.functions.tokens import explode_words
    got = [(r.offset, r.position, r.word) for r in
           explode_words(df, "content", keep=["offset"]).orderBy("offset", "position").collect()]
    assert got == [(1, 0, "主播送了超级火箭"), (1, 1, "666"), (1, 2, "nice"), (1, 3, "nice"),
                   (3, 0, "ａｂｃ"), (3, 1, "full"), (3, 2, "width"), (3, 3, "emoji"), (4, 0, "𠀀𠀀𠀀")]


def test_decode_edge_cases(spark):
    # made-up payloads covering each decoding rule
    cases = [
        ('{"uid":1,"snick":"a","content":"x","date":1793924353959,"rid":5}', True),
        ('{"snick":"a"}', True), ("{}", True), ('{"uid":1,"extra":2}', False),
        ('{"uid":"7"}', True), ('{"uid":"abc","snick":"z"}', False), ('{"snick":12}', True),
        ("{bad", False), ("{'uid':1}", False), ('[{"uid":1}]', False), ("", False), (None, False),
        ("null", False), ("   ", False), ('{"uid":1} junk', True), ('{"uid":1.9}', False),
        ('{"snick":{"a": 1}}', True), ('{"uid":99999999999}', False),
        ('{"date":"2026-11-06T08:15:30.123+0800"}', True), ('{"date":"yesterday"}', False),
        ('{"date":"2026-11-06 08:15:30"}', False), ('{"uid":true}', False),
    ]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [r.decoded for r in decode_json(df, "v", CHAT_SPEC).collect()]
    assert got == [ok for _, ok in cases]
    for (v, ok), g in zip(cases, got):
        b = None if v is None else v.encode()
        assert (bf.decode(b, bf.CHAT) is not None) == ok, v
    allow = [r.decoded for r in decode_json(df, "v", CHAT_SPEC, allow_unknown=True).collect()]
    assert allow[3] is True
    row = decode_json(df, "v", CHAT_SPEC).collect()
    assert row[1].uid == 0 and row[4].uid == 7 and row[6].snick == "12"
    assert row[16].snick == '{"a":1}'
    assert str(row[18].date) == "2026-11-06 00:15:30.123000"
