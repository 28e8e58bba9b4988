"""Streams that remember offset ranges instead of record ids."""

import random

import numpy as np
from pyspark.sql import functions as F

from livetally.streaming.offsets import add_offsets, distinct_offsets

FINITE = {"availableNow": True}


def test_ranges_hold_every_offset_once():
    random.seed(1)
    ranges, seen = np.empty((0, 2), dtype=np.int64), set()
    for _ in range(300):
        offsets = np.array([random.randint(0, 400) for _ in range(random.randint(0, 8))], dtype=np.int64)
        rows, ranges = add_offsets(ranges, offsets)
        first = {o: i for i, o in reversed(list(enumerate(offsets.tolist()))) if o not in seen}
        assert rows.tolist() == sorted(first.values())
        seen |= set(first)
        held = [o for a, b in ranges.tolist() for o in range(a, b)]
        assert held == sorted(seen) and all(b < c for (_, b), (c, _) in zip(ranges.tolist(), ranges[1:].tolist()))


def test_late_copies_count_once_and_state_stays_small(spark, scratch):
    """Five runs over a growing log whose last file repeats records of the first."""
    out, log = f"{scratch}/out", f"{scratch}/log"
    parts = [(0, 30_000), (30_000, 60_000), (60_000, 90_000), (100, 900), (89_990, 90_100)]
    for start, end in parts:
        rows = spark.range(start, end).select(
            F.lit("chat").alias("topic"), (F.col("id") % 3).cast("int").alias("partition"), F.floor(F.col("id") / 3).alias("offset"),
            F.timestamp_micros(F.col("id") * 1_000_003).alias("timestamp"), F.when(F.col("id") % 5 > 0, F.col("id").cast("string").cast("binary")).alias("key"),
            F.when(F.col("id") % 7 > 0, F.col("id").cast("int")).alias("rid"))
        rows.write.mode("append").parquet(log)
        stream = spark.readStream.schema("topic string, `partition` int, offset long, timestamp timestamp, key binary, rid int").parquet(log)
        query = distinct_offsets(stream).writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{scratch}/cp").trigger(**FINITE).start()
        query.awaitTermination()
    got = spark.read.parquet(out)
    want = spark.read.parquet(log).distinct()
    assert got.count() == want.count() == 90_100
    assert got.exceptAll(want).isEmpty()
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 3
