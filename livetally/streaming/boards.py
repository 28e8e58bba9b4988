"""Live leaderboards over the log stream.

Counting runs in Spark's streaming state (checkpointed with the source offsets, so a
restart resumes without loss or double counting); ranking and nesting run on each
micro-batch in ``foreachBatch``, because sorting a stream is limited to complete mode.

* All-time top k uses update mode: a micro-batch carries only keys whose totals
  changed. Totals only grow, so the new top k lies within the previous top k plus the
  changed keys; merging by the larger count also makes a replayed batch harmless. State
  output per trigger is proportional to the changed keys, not to all keys ever seen.
* Windowed top k uses event-time windows with a watermark in append mode: each window is
  emitted once, after the watermark passes its end, and ranked then. Where only the newest
  window matters, items are counted per slide and added up for that window alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from livetally.operators.ranking import top_k, top_n_per_group
from livetally.sources.log import RECORD_KEY
from livetally.streaming.offsets import distinct_offsets
from livetally.streaming.sinks import append_batch, read_current, read_slot, write_current

SLIDE = "5 seconds"
WINDOW = "60 seconds"
REFRESH = "5 seconds"


def distinct_stream(log: DataFrame, *, delay: str | None = None, horizon: str | None = None) -> DataFrame:
    """Each (topic, partition, offset) once on a stream.

    * ``delay``: for windowed consumers. The stream gets the event-time watermark
      (newest timestamp minus ``delay``) and copies are matched on the record id and its
      timestamp, so ids leave the state once the watermark passes; rows older than the
      watermark are dropped, as the windows would drop them anyway.
    * ``horizon``: for all-time consumers. Copies are matched while the watermark is
      within ``horizon`` of the first copy's timestamp, then the id leaves the state; late
      records still count. Exact as long as copies of a record arrive within the horizon.
    * neither: exact for any spacing of copies; the state is ranges of offsets (see
      ``distinct_offsets``).
    """
    if delay is not None:
        return log.withWatermark("timestamp", delay).dropDuplicates([*RECORD_KEY, "timestamp"])
    if horizon is not None:
        return log.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(RECORD_KEY)
    return distinct_offsets(log)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": REFRESH}))


def start_all_time_top(items: DataFrame, key: str, *, k: int, checkpoint: str,
                       publish: Callable[[DataFrame, int], None], trigger: dict | None = None,
                       group: str | None = None, name: str | None = None) -> StreamingQuery:
    """Keep the all-time top ``k`` of ``key`` (per ``group`` if given) current.

    ``items`` has one row per occurrence. ``publish(ranked, batch_id)`` receives the new
    ranking (rank, key, n; with ``group`` first when grouped) after every micro-batch.
    """
    keys = [group, key] if group else [key]
    counts = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    state_path = f"{checkpoint}/ranking"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.select(*keys, "n")
        prev = read_current(spark, state_path, before=batch_id)
        if prev is not None:
            changed = changed.unionByName(prev.select(*keys, "n"))
        cand = changed.groupBy(*keys).agg(F.max("n").alias("n"))
        ranked = top_n_per_group(cand, group, key, "n", k) if group else top_k(cand, key, "n", k)
        write_current(ranked, state_path, batch_id)
        publish(read_slot(spark, state_path, batch_id), batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", f"{checkpoint}/query"))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def slide_counts(items: DataFrame, key: str, groups: list[str], ts_col: str) -> DataFrame:
    """Counts of ``key`` per closed slide, and which windows have items at all: ``counted``, ``end``, groups, key, n.

    An item is counted in the one slide it falls in, not in each of the windows around it, so the
    state grows with the items. Rows that aren't ``counted`` only tell that a window has items.
    An item must be newer than the watermark when it comes, as ``distinct_stream`` sees to.
    """
    own = F.col("w.end") <= F.col(ts_col) + F.expr(f"interval {SLIDE}")
    return (items.select(F.window(ts_col, WINDOW, SLIDE).alias("w"), ts_col, *groups, key)
            .select("w", own.alias("counted"), *groups, F.when(own, F.col(key)).alias(key))
            .groupBy("w", "counted", *groups, key).agg(F.count(F.lit(1)).alias("n"))
            .select("counted", F.col("w.end").alias("end"), *groups, key, "n"))


def newest_window_top(closed: DataFrame, batch_id: int, key: str, groups: list[str], k: int, path: str) -> DataFrame:
    """The top ``k`` of the newest window that a micro-batch of ``slide_counts`` closes, per group.

    The slides are stored at ``path``, where the next micro-batch finds those its windows reach back to.
    """
    spark = closed.sparkSession
    in_window = F.col("end") > F.col("window_end") - F.expr(f"interval {WINDOW}")
    slides = closed.withColumn("new", F.lit(True))
    before = read_current(spark, path, before=batch_id)
    if before is not None:
        last = before.agg(F.max("end").alias("window_end"))
        recent = before.where("counted").crossJoin(F.broadcast(last)).where(in_window)
        slides = slides.unionByName(recent.select(*closed.columns, F.lit(False).alias("new")))
    write_current(slides, path, batch_id)
    stored = read_slot(spark, path, batch_id)
    newest = F.broadcast(stored.where("new").groupBy(*groups).agg(F.max("end").alias("window_end")))
    of_window = (stored.join(newest, groups) if groups else stored.crossJoin(newest)).where(F.col("counted") & in_window)
    counts = of_window.groupBy("window_end", *groups, key).agg(F.sum("n").alias("n"))
    return top_n_per_group(counts, ["window_end", *groups], key, "n", k)


def start_window_top(items: DataFrame, key: str, *, k: int, checkpoint: str,
                     publish: Callable[[DataFrame, int], None], ts_col: str = "timestamp",
                     group: str | None = None, newest_only: bool = False, trigger: dict | None = None,
                     name: str | None = None) -> StreamingQuery:
    """Rank every closed sliding window (per ``group`` if given).

    ``publish(ranked, batch_id)`` gets window_end, [group,] rank, key, n. With
    ``newest_only`` only the newest window closed in each micro-batch (per group) is
    ranked, which is all a current board shows. ``items`` must carry an event-time
    watermark on ``ts_col`` (see ``distinct_stream``).
    """
    groups = [group] if group else []
    if newest_only:
        counts = slide_counts(items, key, groups, ts_col)
        writer = (counts.writeStream.outputMode("append")
                  .foreachBatch(lambda b, i: publish(newest_window_top(b, i, key, groups, k, f"{checkpoint}/slides"), i))
                  .option("checkpointLocation", f"{checkpoint}/query"))
        return _trigger(writer.queryName(name) if name else writer, trigger).start()
    counts = (items
              .groupBy(F.window(ts_col, WINDOW, SLIDE).alias("w"), *groups, key)
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.end").alias("window_end"), *groups, key, "n"))

    def rank(batch: DataFrame, batch_id: int) -> None:
        publish(top_n_per_group(batch, ["window_end", *groups], key, "n", k), batch_id)

    writer = (counts.writeStream.outputMode("append").foreachBatch(rank)
              .option("checkpointLocation", f"{checkpoint}/query"))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def start_window_counts(items: DataFrame, key: str, *, checkpoint: str, out: str,
                        ts_col: str = "timestamp", trigger: dict | None = None) -> StreamingQuery:
    """Append every closed window's counts (window_end, key, n) to the table at ``out``.

    ``items`` must carry an event-time watermark on ``ts_col`` (see ``distinct_stream``).
    """
    counts = (items
              .groupBy(F.window(ts_col, WINDOW, SLIDE).alias("w"), key)
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.end").alias("window_end"), key, "n"))
    writer = (counts.writeStream.outputMode("append")
              .foreachBatch(lambda b, i: append_batch(b, out, i))
              .option("checkpointLocation", f"{checkpoint}/query"))
    return _trigger(writer, trigger).start()


def start_complete(counts: DataFrame, *, checkpoint: str, publish: Callable[[DataFrame, int], None],
                   trigger: dict | None = None) -> StreamingQuery:
    """Publish a complete-mode aggregate after every micro-batch (for bounded key sets)."""
    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{checkpoint}/query"))
    return _trigger(writer, trigger).start()


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for finite (availableNow) queries to finish; re-raise a query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
