"""Vehicle position readings: parsing, and speed between successive readings.

Readings are paired per vehicle in reading-time order (then position). The pairing never
gathers a whole vehicle into one task: readings are split into time buckets per vehicle,
paired with ``lag`` inside each bucket, and each bucket's first reading is paired with the
last reading of the vehicle's previous non-empty bucket, found on a per-bucket summary.
A vehicle with a third of all readings is therefore spread over as many tasks as it has
buckets, and the only shuffle of the readings is the one on (vehicle, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, nothing else.
POSITION_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Reading time as yyyy-MM-dd HH:mm:ss (24-hour clock), read as UTC.
READ_AT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
RAW_COLUMNS = ["vehicle", "position", "read_at", "arrived"]
DAILY_RESET = "11:32"
BUCKET_SECONDS = 3600
DAY_SECONDS = 86400
MAX_GAP_MINUTES = 10


def _parsed_time(text: Column) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))


def parse_readings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): typed readings, and the raw rows that fail to parse.

    Accepted: vehicle, position_m (metres), read_at (UTC timestamp), arrived. Rejected
    rows keep the raw columns unchanged. Repeated rows stay repeated.
    """
    ts = _parsed_time(F.col("read_at"))
    ok = (F.col("vehicle").isNotNull() & F.col("position").rlike(POSITION_TEXT)
          & F.col("read_at").rlike(READ_AT_TEXT) & ts.isNotNull())
    flagged = raw.select(*RAW_COLUMNS, F.coalesce(ok, F.lit(False)).alias("ok"))
    accepted = flagged.where("ok").select(
        "vehicle", F.col("position").cast("double").alias("position_m"),
        _parsed_time(F.col("read_at")).alias("read_at"), "arrived")
    rejected = flagged.where(~F.col("ok")).select(*RAW_COLUMNS)
    return accepted, rejected


def clock_seconds(clock: str) -> int:
    """Seconds after midnight of an ``HH:mm`` clock time."""
    hours, minutes = clock.split(":")
    return int(hours) * 3600 + int(minutes) * 60


def _epoch_seconds(ts: Column) -> Column:
    return F.unix_micros(ts) / 1_000_000


def _floor_div(x: Column, step: int) -> Column:
    return F.floor(x / step).cast("long")


def speed_rows(pairs: DataFrame) -> DataFrame:
    """Distance, elapsed hours and speed from (vehicle, read_at, position_m, prev_at, prev_pos)."""
    hours = (F.unix_micros("read_at") - F.unix_micros("prev_at")) / 3_600_000_000
    distance = (F.col("position_m") - F.col("prev_pos")) / 1000
    return pairs.where(F.col("prev_at").isNotNull()).select(
        "vehicle", "read_at", "position_m", distance.alias("distance_km"), hours.alias("hours"),
        F.when(hours != 0, distance / hours).alias("speed_kmh"))


def station_speed(readings: DataFrame, *, reset_clock: str | None = None,
                  bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Speed between successive distinct readings of each vehicle.

    ``reset_clock`` (``HH:mm`` UTC) restarts pairing every day at that time: a vehicle's
    first reading of each period gives no row. Columns: vehicle, read_at, position_m,
    distance_km, hours, speed_kmh.
    """
    return speed_rows(successive_readings(readings, reset_clock=reset_clock, bucket_seconds=bucket_seconds))


def successive_readings(readings: DataFrame, *, reset_clock: str | None = None,
                        bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Distinct readings with the one before each: vehicle, read_at, position_m, prev_at, prev_pos."""
    if reset_clock is not None and DAY_SECONDS % bucket_seconds:
        raise ValueError("bucket length must divide a day")
    offset = clock_seconds(reset_clock) if reset_clock is not None else 0
    since = _epoch_seconds(F.col("read_at")) - offset
    base = (readings.select("vehicle", "read_at", "position_m")
            .withColumn("bucket", _floor_div(since, bucket_seconds))
            .withColumn("period", _floor_div(since, DAY_SECONDS) if reset_clock is not None else F.lit(0).cast("long")))
    keyed = base.repartition("vehicle", "bucket").distinct()
    order = Window.partitionBy("vehicle", "bucket").orderBy("read_at", "position_m")
    inner = keyed.select("vehicle", "bucket", "period", "read_at", "position_m",
                         F.lag("read_at").over(order).alias("in_at"),
                         F.lag("position_m").over(order).alias("in_pos"))
    # a bucket's last reading; copies do not change a maximum, so this aggregates straight
    # from the scan, partially on the map side, and shuffles one row per task and bucket
    last = (base.groupBy("vehicle", "bucket", "period")
            .agg(F.max(F.struct("read_at", "position_m")).alias("last")))
    shift = Window.partitionBy("vehicle", "period").orderBy("bucket")
    carried = last.select("vehicle", "bucket", F.lag("last").over(shift).alias("carry"))
    joined = inner.join(carried, ["vehicle", "bucket"], "left")
    return joined.select(
        "vehicle", "read_at", "position_m",
        F.coalesce("in_at", F.col("carry.read_at")).alias("prev_at"),
        F.when(F.col("in_at").isNotNull(), F.col("in_pos")).otherwise(F.col("carry.position_m")).alias("prev_pos"))


def minute_positions(readings: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Where each vehicle was at every full UTC minute: vehicle, minute, position_m.

    Between two readings at most ``max_gap_minutes`` apart it moves evenly. Across longer gaps,
    and after the last reading, only minutes with a reading of their own have a position.
    """
    at, before = F.unix_seconds("read_at"), F.unix_seconds("prev_at")
    near = at - before <= max_gap_minutes * 60
    pairs = successive_readings(readings).where("prev_at is not null").select(
        "vehicle", "position_m", "prev_pos", at.alias("at"), before.alias("before"), F.ceil(before / 60).alias("first"),
        F.floor(F.when(near, at - 1).otherwise(before) / 60).alias("last"))
    minutes = pairs.where("first <= last").withColumn("minute", F.explode(F.sequence(F.col("first") * 60, F.col("last") * 60, F.lit(60).cast("long"))))
    way = (F.col("minute") - F.col("before")) / (F.col("at") - F.col("before"))
    moved = F.col("prev_pos") + (F.col("position_m") - F.col("prev_pos")) * way
    # rounding must not carry a vehicle past either reading
    between = F.greatest(F.least("prev_pos", "position_m"), F.least(F.greatest("prev_pos", "position_m"), moved))
    last = readings.groupBy("vehicle").agg(F.max(F.struct("read_at", "position_m")).alias("last")).select(
        "vehicle", F.unix_seconds("last.read_at").alias("minute"), "last.position_m").where("minute % 60 = 0")
    return minutes.select("vehicle", "minute", between.alias("position_m")).unionByName(last).select(
        "vehicle", F.timestamp_seconds("minute").alias("minute"), "position_m")


STATION_SPEED_SQL = """WITH parsed AS (
  SELECT vehicle, CAST(position AS DOUBLE) AS position_m,
         CAST(strptime(read_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS read_at
  FROM station_log
  WHERE vehicle IS NOT NULL AND regexp_full_match(position, '[+-]?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(read_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(read_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), readings AS (SELECT DISTINCT vehicle, read_at, position_m FROM parsed__PERIOD__
), paired AS (
  SELECT vehicle, read_at, position_m,
         lag(read_at) OVER w AS prev_at, lag(position_m) OVER w AS prev_pos
  FROM readings WINDOW w AS (PARTITION BY vehicle__PARTITION__ ORDER BY read_at, position_m)
)
SELECT vehicle, read_at::TIMESTAMPTZ AS read_at, position_m, (position_m - prev_pos) / 1000 AS distance_km,
       (epoch_us(read_at) - epoch_us(prev_at)) / 3600000000.0 AS hours,
       CASE WHEN read_at <> prev_at THEN ((position_m - prev_pos) / 1000)
            / ((epoch_us(read_at) - epoch_us(prev_at)) / 3600000000.0) END AS speed_kmh
FROM paired WHERE prev_at IS NOT NULL"""


def station_speed_sql(reset_clock: str | None = None) -> str:
    """Reference SQL (DuckDB) for ``station_speed`` over table station_log."""
    if reset_clock is None:
        return STATION_SPEED_SQL.replace("__PERIOD__", "").replace("__PARTITION__", "")
    offset = clock_seconds(reset_clock)
    period = f"\n), keyed AS (SELECT *, floor((epoch(read_at) - {offset}) / 86400) AS period FROM readings"
    sql = STATION_SPEED_SQL.replace("__PERIOD__", period).replace("__PARTITION__", ", period")
    return sql.replace("FROM readings WINDOW", "FROM keyed WINDOW")


STATION_SPEED_SQL_PLAIN = station_speed_sql()
STATION_SPEED_DAILY_RESET_SQL = station_speed_sql(DAILY_RESET)

_READING_OK = """vehicle IS NOT NULL AND regexp_full_match(position, '[+-]?[0-9]+(\\.[0-9]+)?')
    AND regexp_full_match(read_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(read_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL"""

STATION_READINGS_SQL = f"""SELECT vehicle, CAST(position AS DOUBLE) AS position_m,
       CAST(strptime(read_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)::TIMESTAMPTZ AS read_at, arrived
FROM station_log WHERE {_READING_OK}"""

STATION_REJECTS_SQL = f"""SELECT vehicle, position, read_at, arrived FROM station_log
WHERE NOT COALESCE({_READING_OK}, false)"""

MINUTE_POSITIONS_SQL = f"""WITH parsed AS ({STATION_READINGS_SQL}),
readings AS (SELECT DISTINCT vehicle, epoch_us(read_at) // 1000000 AS sec, position_m FROM parsed),
paired AS (SELECT *, lead(sec) OVER w AS next_at, lead(position_m) OVER w AS next_pos
           FROM readings WINDOW w AS (PARTITION BY vehicle ORDER BY sec, position_m)),
minutes AS (SELECT *, unnest(range((sec + 59) // 60 * 60, CASE WHEN next_at - sec <= {MAX_GAP_MINUTES * 60} THEN next_at ELSE sec + 1 END, 60)) AS minute FROM paired)
SELECT vehicle, to_timestamp(minute) AS minute,
       CASE WHEN minute = sec THEN position_m ELSE position_m + (next_pos - position_m) * ((minute - sec) / (next_at - sec)) END AS position_m
FROM minutes"""
