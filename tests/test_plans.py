"""Physical-plan properties the jobs rely on for scale."""

import re

from conftest import data_dir
from livetally import entrypoints as jobs
from livetally.plans import boards
from livetally.schemas import STAGED_CHAT


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_room_board_prunes_columns_and_pushes_the_topic_filter(spark):
    plan = _plan(jobs.top_rooms(spark, data_dir("sf0.001")))
    scan = _scan_lines(plan)[0]
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,dy_danmu)]" in scan
    read_schema = re.search(r"ReadSchema: (struct<[^>]*>)", scan).group(1)
    assert "value" not in read_schema
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_payload_is_parsed_once_per_row(spark):
    plan = _plan(jobs.top_users(spark, data_dir("sf0.001")))
    assert plan.count("from_json(") == 1
    assert "Generate inline" in plan


def test_window_ranks_cut_before_the_shuffle(spark):
    plan = _plan(jobs.top_words_window(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_sum" in plan and "partial_count" in plan


def test_gift_dictionary_is_broadcast(spark):
    plan = _plan(jobs.gift_totals(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_vehicle_readings_shuffle_once(spark):
    plan = _plan(jobs.station_speed(spark, data_dir("sf0.001")))
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(vehicle" in line
            and "REPARTITION_BY_COL" in line]
    assert len(wide) == 1


def test_newest_window_filters_by_time_in_the_scan(spark, scratch):
    from pyspark.sql import functions as F
    # made-up messages: the newest one holds no word, and the one with words is days older
    rows = [(0, i, t, "1", "a", text, True) for i, (t, text) in enumerate([
        ("2026-01-01 10:00:03", "hello hello"), ("2026-01-01 09:00:00", "early"), ("2026-01-09 10:00:59", "?")])]
    made = spark.createDataFrame(rows, "partition int, offset long, t string, room_key string, snick string, content string, decoded boolean")
    made.select("partition", "offset", F.to_timestamp("t").alias("timestamp"), "room_key", "snick", "content", "decoded").write.parquet(scratch)
    stored = spark.read.schema(STAGED_CHAT).parquet(scratch)
    words = stored.select("timestamp", F.explode(F.expr("regexp_extract_all(content, '[a-z]+', 0)")).alias("word"))
    counts = boards.newest_window_counts(words, "word", boards.time_range(stored))
    assert [(str(r.window_end), r.word, r.n) for r in counts.collect()] == [("2026-01-01 10:01:00", "hello", 2)]
    assert "GreaterThanOrEqual(timestamp,2026-01-01" in _scan_lines(_plan(counts))[0]
    assert boards.newest_window_counts(words.limit(0), "word", None).count() == 0
