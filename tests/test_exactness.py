"""Cases at the edges: many log partitions, tied counts, line breaks, empty texts, closed windows."""

import glob
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from livetally import entrypoints as jobs
from livetally.operators.ranking import approx_top_k
from livetally.plans import chat, gifts, stations
from livetally.plans.records import merge_records, read_records
from livetally.schemas import ENVELOPE_COLUMNS
from livetally.sources.log import read_log
from livetally.sources.tables import read_table


def test_merging_again_changes_nothing_with_thousands_of_log_partitions(spark, scratch):
    log = spark.range(6000).select(F.lit(b"k").alias("key"), F.lit(b"v").alias("value"), F.lit("dy_danmu").alias("topic"),
                                   (F.col("id") % 2000).cast("int").alias("partition"), F.col("id").alias("offset"),
                                   F.timestamp_seconds("id").alias("timestamp")).select(*ENVELOPE_COLUMNS)
    for _ in range(2):
        merge_records(spark, log, f"{scratch}/records")
    assert read_records(spark, f"{scratch}/records").count() == 6000
    merge_records(spark, log.limit(0), f"{scratch}/records")
    merge_records(spark, log.withColumn("offset", F.col("offset") + 3000), f"{scratch}/records")
    assert read_records(spark, f"{scratch}/records").select("partition", "offset").distinct().count() == read_records(spark, f"{scratch}/records").count()


@pytest.mark.parametrize("times", [1, 20])
def test_approximate_boards_are_full_when_counts_tie(spark, times):
    items = spark.range(3000 * times).select((F.col("id") % 3000).cast("string").alias("word"))
    got = approx_top_k(items, "word", 10, 0.0005).collect()
    assert [r.rank for r in got] == list(range(1, 11))
    assert all(times - 0.0005 * 3000 * times <= r.n <= times for r in got)


def test_numbers_with_a_line_break_are_refused(spark):
    # made-up payloads: a quoted number with a trailing line break isn't an integer
    payloads = ['{"uid":"7","rid":1}', '{"uid":"7\\n","rid":1}']
    rows = spark.createDataFrame([(0, i, None, None, p.encode()) for i, p in enumerate(payloads)],
                                 "partition int, offset long, timestamp timestamp, key binary, value binary")
    assert {r.offset: r.decoded for r in chat.decode_chat(rows).collect()} == {0: True, 1: False}
    read = spark.createDataFrame([("v", "12.5", "2026-11-06 10:00:00", None), ("v", "12.5\n", "2026-11-06 10:00:00", None),
                                  ("v", "12.5", "2026-11-06 10:00:00\n", None)], "vehicle string, position string, read_at string, arrived timestamp")
    good, bad = stations.parse_readings(read)
    assert (good.count(), bad.count()) == (1, 2)


@pytest.fixture(scope="module")
def ordered_log(spark, tmp_path_factory):
    """The stored tables with the log in time order, so no record is late, in one folder."""
    import os
    import shutil

    import pyarrow.parquet as pq
    folder, src = tmp_path_factory.mktemp("ordered"), data_dir("sf0.001")
    for path in glob.glob(f"{src}/*.parquet"):
        if not path.endswith("topic_log.parquet"):
            shutil.copy(path, folder)
    log = pq.read_table(f"{src}/topic_log.parquet").sort_by("timestamp")
    step = -(-log.num_rows // 4)
    for i in range(4):
        path = f"{folder}/topic_log-{i}.parquet"
        pq.write_table(log.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return str(folder)


@pytest.mark.parametrize("name", ["words", "rooms", "users", "senders"])
def test_every_closed_window_of_a_log_in_order_is_exact(spark, ordered_log, monkeypatch, name):
    read = jobs.read_log_stream
    monkeypatch.setattr(jobs, "read_log_stream", lambda *a, **b: read(*a, **b, max_files_per_trigger=1))
    log = read_log(spark, f"{data_dir('sf0.001')}/topic_log.parquet")
    if name == "senders":
        events = gifts.gift_enrich(log, read_table(spark, ordered_log, "gift_dictionary"))
        ends = F.explode(F.sequence(F.lit(5), F.lit(60), F.lit(5))).alias("ahead")
        end = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 5) * 5 + F.col("ahead"))
        counts = events.select("*", ends).groupBy(end.alias("window_end"), "gift_name", F.col("nickName").alias("sender")).agg(F.count("*").alias("n"))
        from livetally.operators.ranking import top_n_per_group
        want, newest = top_n_per_group(counts, ["window_end", "gift_name"], "sender", "n", 20), events
    else:
        want, newest = getattr(chat, f"top_{name}_window")(log), log.where("topic = 'dy_danmu'")
    got = getattr(jobs, f"stream_top_{name}_window")(spark, ordered_log)
    last = newest.agg(F.max("timestamp")).first()[0]
    closed = want.where(F.col("window_end") <= F.lit(last)).select(*got.columns)
    assert closed.count() > 0
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, closed.collect()))
