"""Idempotent micro-batch outputs: replays rewrite, empty boards keep their value.

All rows here are made up for the tests.
"""

from pyspark.sql import types as T

from livetally.streaming import sinks
from livetally.streaming.jobs import read_boards, write_boards
from livetally.streaming.sinks import (append_batch, read_appended, read_counts, read_current, write_changed_counts,
                                       write_current)

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def test_replayed_batch_rewrites_its_rows(spark, scratch):
    out = f"{scratch}/appended"
    assert read_appended(spark, out, SCHEMA).count() == 0
    append_batch(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), out, 0)
    append_batch(spark.createDataFrame([("c", 3)], SCHEMA), out, 1)
    # batch 1 replayed after a failure, with the same rows
    append_batch(spark.createDataFrame([("c", 3)], SCHEMA), out, 1)
    assert sorted(tuple(r) for r in read_appended(spark, out, SCHEMA).collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_current_value_slots(spark, scratch):
    path = f"{scratch}/current"
    assert read_current(spark, path) is None
    for batch_id in range(4):
        write_current(spark.createDataFrame([("x", batch_id)], SCHEMA), path, batch_id)
        before = read_current(spark, path, before=batch_id + 1).collect()
        assert [(r.k, r.n, r.batch_id) for r in before] == [("x", batch_id, batch_id)]
    newest = read_current(spark, path).collect()
    assert [(r.k, r.n, r.batch_id) for r in newest] == [("x", 3, 3)]
    # the previous value stays readable while the next batch rewrites the other slot
    assert [r.n for r in read_current(spark, path, before=4).collect()] == [3]


def test_changed_counts_survive_merges_and_replays(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_EVERY", 3)
    out, want = f"{scratch}/counts", {}
    for batch_id in range(11):
        # each key changes once in a few batches; batch 4 brings nothing
        changed = {} if batch_id == 4 else {k: batch_id + 1 for k in ("a", None, f"only {batch_id}") if k != "a" or batch_id < 2}
        want |= changed
        for _ in range(1 + (batch_id in (2, 3, 5))):  # some batches are replayed, merging ones too
            write_changed_counts(spark.createDataFrame(list(changed.items()), SCHEMA), out, batch_id)
        assert {r.k: r.n for r in read_counts(spark, out).collect()} == want
        newest = spark.read.parquet(f"{out}/part=changes-{batch_id % 3}")
        assert newest.count() == len(changed)  # counts that didn't change aren't written again


def test_empty_board_keeps_previous_value(spark, scratch):
    out = f"{scratch}/boards"
    schema = "board string, value string, window_end timestamp"
    write_boards(spark.createDataFrame([("a", "[1]", None), ("b", "[2]", None)], schema), out, 0)
    write_boards(spark.createDataFrame([], schema), out, 1)
    write_boards(spark.createDataFrame([("b", "[3]", None)], schema), out, 2)
    got = {r.board: (r.value, r.batch_id) for r in read_boards(spark, out).collect()}
    assert got == {"a": ("[1]", 0), "b": ("[3]", 2)}


def test_streaming_jobs_keep_a_chosen_state_store(spark):
    from livetally import session
    key = session.STATE_STORE_CONF
    before = spark.conf.get(key, None)
    try:
        spark.conf.set(key, session.DEFAULT_STATE_STORE)
        session.use_rocksdb_state(spark)
        assert spark.conf.get(key) == session.ROCKSDB_STATE_STORE
        spark.conf.set(key, "example.CustomStateStoreProvider")
        session.use_rocksdb_state(spark)
        assert spark.conf.get(key) == "example.CustomStateStoreProvider"
    finally:
        spark.conf.set(key, before or session.DEFAULT_STATE_STORE)


def test_state_stores_reserve_no_disk_unless_the_session_asks(spark):
    from livetally import session
    key = session.RESERVE_DISK_CONF
    state_store, before = spark.conf.get(session.STATE_STORE_CONF, session.DEFAULT_STATE_STORE), spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        session.use_rocksdb_state(spark)
        assert spark.conf.get(key) == "false"
        spark.conf.set(key, "true")
        session.use_rocksdb_state(spark)
        assert spark.conf.get(key) == "true"
    finally:
        spark.conf.set(session.STATE_STORE_CONF, state_store)
        spark.conf.set(key, before or "false")
