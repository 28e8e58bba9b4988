"""Live vehicle speeds: pair each reading with the vehicle's previous accepted reading.

Readings count in arrival order. One is ignored if it repeats an accepted reading or is older
than the newest reading before it, so acceptance is a running maximum of reading times. That
maximum has two levels: inside an hour of arrivals of one vehicle, and over the hours before
it, of which only one row each is looked at. A vehicle that sends a third of all readings is
dealt to as many tasks as its backlog has hours.

Between micro-batches a small table keeps each vehicle's newest accepted readings. They take
part in the next micro-batch as readings that came first. Pairs never cross the daily reset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import WindowSpec

from livetally.plans.stations import DAILY_RESET, clock_seconds, parse_readings, speed_rows
from livetally.streaming.sinks import append_batch, read_current, write_current

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

# ``turn`` is the micro-batch that brought a reading.
ARRIVED = ["vehicle", "read_us", "position_m", "turn", "arrived_us"]
LATEST = T.StructType([
    T.StructField("vehicle", T.StringType()),
    T.StructField("read_us", T.LongType()),
    T.StructField("position_m", T.DoubleType()),
    T.StructField("turn", T.LongType()),
    T.StructField("arrived_us", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

_HOUR = ["vehicle", "turn", "hour"]


def _in_hour() -> WindowSpec:
    return Window.partitionBy(*_HOUR).orderBy("arrived_us", "read_us", "position_m")


def _hours_before() -> WindowSpec:
    return Window.partitionBy("vehicle").orderBy("turn", "hour").rowsBetween(Window.unboundedPreceding, -1)


def accepted_readings(readings: DataFrame) -> DataFrame:
    """The rows of ``readings`` (columns ``ARRIVED``) that count, each once, and their arrival ``hour``."""
    once = (readings.groupBy("vehicle", "read_us", "position_m").agg(F.min(F.struct("turn", "arrived_us")).alias("first"))
            .select("vehicle", "read_us", "position_m", "first.*", F.floor(F.col("first.arrived_us") / HOUR_MICROS).alias("hour")))
    newest = once.groupBy(*_HOUR).agg(F.max("read_us").alias("newest"))
    carried = newest.select(*_HOUR, F.max("newest").over(_hours_before()).alias("carried"))
    inside = F.max("read_us").over(_in_hour().rowsBetween(Window.unboundedPreceding, -1))
    running = once.withColumn("inside", inside).join(carried, _HOUR)
    return running.where("read_us >= coalesce(greatest(inside, carried), read_us)").select(*ARRIVED, "hour")


def paired_readings(accepted: DataFrame, reset_us: int) -> DataFrame:
    """Speeds between successive ``accepted`` readings of a period, with the ``turn`` of the later one.

    Periods start ``reset_us`` after midnight.
    """
    reading = F.struct("read_us", "position_m")
    last = accepted.groupBy(*_HOUR).agg(F.max_by(reading, F.struct("arrived_us", "read_us", "position_m")).alias("last"))
    carried = last.select(*_HOUR, F.last("last", ignorenulls=True).over(_hours_before()).alias("carried"))
    pairs = accepted.withColumn("inside", F.lag(reading).over(_in_hour())).join(carried, _HOUR).withColumn("before", F.coalesce("inside", "carried"))
    same = F.floor((F.col("read_us") - reset_us) / DAY_MICROS) == F.floor((F.col("before.read_us") - reset_us) / DAY_MICROS)
    return pairs.where(same).select("vehicle", F.timestamp_micros("read_us").alias("read_at"), "position_m", "turn",
                                    F.timestamp_micros("before.read_us").alias("prev_at"), F.col("before.position_m").alias("prev_pos"))


def latest_readings(accepted: DataFrame) -> DataFrame:
    """The accepted readings with each vehicle's newest time: what later arrivals are compared with."""
    times = accepted.groupBy("vehicle", "read_us").agg(F.collect_list(F.struct("position_m", "turn", "arrived_us")).alias("readings"))
    newest = times.groupBy("vehicle").agg(F.max(F.struct("read_us", "readings")).alias("newest"))
    return newest.select("vehicle", "newest.read_us", F.inline("newest.readings"))


def start_station_speed(raw: DataFrame, *, out: str, quarantine: str, checkpoint: str,
                        reset_clock: str = DAILY_RESET, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the speed query (rows appended to ``out``) and the rejects query (``quarantine``)."""
    accepted, rejected = parse_readings(raw)
    reset_us = clock_seconds(reset_clock) * 1_000_000
    latest = f"{checkpoint}/latest"
    arrivals = accepted.select("vehicle", F.unix_micros("read_at").alias("read_us"), "position_m",
                               F.unix_micros("arrived").alias("arrived_us"))

    def advance(batch: DataFrame, batch_id: int) -> None:
        readings = batch.withColumn("turn", F.lit(batch_id).cast("long")).select(*ARRIVED)
        before = read_current(batch.sparkSession, latest, before=batch_id, schema=LATEST)
        if before is not None:
            readings = readings.unionByName(before.select(*ARRIVED))
        counted = accepted_readings(readings).persist()
        append_batch(speed_rows(paired_readings(counted, reset_us).where(F.col("turn") == batch_id)), out, batch_id)
        write_current(latest_readings(counted), latest, batch_id)
        counted.unpersist()

    trig = trigger or {"processingTime": "20 seconds"}
    q1 = (arrivals.writeStream.outputMode("append").foreachBatch(advance)
          .option("checkpointLocation", f"{checkpoint}/speeds").trigger(**trig).start())
    q2 = (rejected.writeStream.outputMode("append").foreachBatch(lambda b, i: append_batch(b, quarantine, i))
          .option("checkpointLocation", f"{checkpoint}/rejects").trigger(**trig).start())
    return [q1, q2]
