"""Join helpers with an explicit size check before any broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup side shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    Beyond the bound the join is left to the planner (sort-merge, or a broadcast that
    adaptive execution proves small at run time). Counting costs one small job.
    """
    return F.broadcast(small) if small.count() <= max_rows else small
