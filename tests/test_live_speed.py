"""Live vehicle speeds against a plain version that takes one reading after the other."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

import bruteforce
from livetally.schemas import SPEED
from livetally.streaming.sinks import read_appended
from livetally.streaming.stations import start_station_speed

HOUR = 3_600_000_000
NOON = 1_762_430_400_000_000


def plain_speeds(batches, reset_us):
    """(vehicle, read_us, position, distance, hours, speed) of every pair, micro-batch by micro-batch."""
    state, out = {}, []
    for batch in batches:
        arrived = defaultdict(list)
        for vehicle, position, read_us, arrived_us in sorted(batch, key=lambda r: (r[3], r[2], r[1])):
            arrived[vehicle].append((read_us, position))
        for vehicle, readings in arrived.items():
            rows, state[vehicle] = bruteforce.pair_readings(readings, state.get(vehicle), reset_us)
            out += [(vehicle, *row) for row in rows]
    return out


def test_speeds_equal_the_plain_version_on_late_and_repeated_arrivals(spark, scratch):
    random.seed(7)
    batches = []
    for n in range(3):
        batch = []
        for i in range(1500):
            # made-up readings: half of them from one vehicle, many late, some at equal times or repeated
            vehicle = random.choice(["busy", "busy", "busy", "a", "b", "c"])
            arrived = NOON + (n * 1500 + i) * HOUR // 100
            read = (arrived - random.choice([0, 0, 0, 1, 5, 30]) * 60_000_000) // 60_000_000 * 60_000_000
            batch.append((vehicle, float(random.randint(0, 3) + i), read, arrived))
        batch += random.sample(batch, 50) + random.sample(batches[-1] if batches else batch, 50)
        batches.append(batch)
    raw = f"{scratch}/raw"
    stream_schema = "vehicle string, position string, read_at string, arrived timestamp"
    for batch in batches:
        rows = spark.createDataFrame(batch, "vehicle string, position double, read_us long, arrived_us long").select(
            "vehicle", F.col("position").cast("string").alias("position"),
            F.date_format(F.timestamp_micros("read_us"), "yyyy-MM-dd HH:mm:ss").alias("read_at"), F.timestamp_micros("arrived_us").alias("arrived"))
        rows.coalesce(1).write.mode("append").parquet(raw)
        stream = spark.readStream.schema(stream_schema).parquet(raw)
        for query in start_station_speed(stream, out=f"{scratch}/out", quarantine=f"{scratch}/bad", checkpoint=f"{scratch}/cp", trigger={"availableNow": True}):
            query.awaitTermination()
    rows = read_appended(spark, f"{scratch}/out", SPEED).select("vehicle", F.unix_micros("read_at"), "position_m", "distance_km", "hours", "speed_kmh")
    want = plain_speeds(batches, (11 * 60 + 32) * 60_000_000)
    assert len(want) > 2000

    def rounded(found):
        return sorted((tuple(None if x is None else round(x, 6) if isinstance(x, float) else x for x in row) for row in found), key=repr)
    assert rounded(map(tuple, rows.collect())) == rounded(want)
