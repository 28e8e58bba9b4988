"""Counting operators: all-time counts and sliding-window counts.

Every count aggregates partially on the map side before the shuffle, so a hot key (a room
with a tenth of all traffic, a spam word) is combined inside each task and crosses the
network once per task, not once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS = 1_000_000


def count_by(df: DataFrame, keys: Sequence[str | Column], n_col: str = "n") -> DataFrame:
    """Rows per distinct key combination; null is a key of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n_col))


def pane_index(ts: Column, slide_seconds: int) -> Column:
    """Index of the slide-long pane holding ``ts``: floor(epoch micros / slide), exact."""
    micros = F.unix_micros(ts)
    step = F.lit(slide_seconds * MICROS)
    return ((micros - F.pmod(micros, step)) / step).cast("long")


def sliding_counts(df: DataFrame, ts_col: str, keys: Sequence[str], *, window_seconds: int = 60,
                   slide_seconds: int = 5, n_col: str = "n") -> DataFrame:
    """Counts per window and key for windows [end - window, end), end a multiple of slide.

    Rows are first counted per slide-long pane (one shuffle of pane partials), and only the
    pane counts are spread over the ``window / slide`` windows that cover them, so each raw
    row is read once instead of once per window. Windows without rows give no rows.
    Columns: window_end, keys..., n.
    """
    if window_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    spread = window_seconds // slide_seconds
    panes = (df.select(pane_index(F.col(ts_col), slide_seconds).alias("pane"), *keys)
             .groupBy("pane", *keys).agg(F.count(F.lit(1)).alias("pane_n")))
    ends = panes.select(
        F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + spread)).alias("end_pane"),
        *keys, "pane_n")
    return (ends.groupBy("end_pane", *keys).agg(F.sum("pane_n").alias(n_col))
            .select(F.timestamp_micros(F.col("end_pane") * (slide_seconds * MICROS)).alias("window_end"),
                    *keys, n_col))
