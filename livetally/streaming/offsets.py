"""Each log record once on a stream, remembered as ranges of offsets.

A log partition hands out rising offsets, so what has been read of it is a few ranges, however
long it runs. They replace one state row per record: a record costs nothing once its neighbours
are in, and a copy is recognised however much later it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets that share a state row, so that a busy log partition is dealt to several tasks.
SPAN_OFFSETS = 1 << 16
SPAN = "_offset_span"


def add_offsets(ranges: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``offsets`` are new, and the ranges with them in.

    ``ranges`` has a row [first, last + 1] for each run of known offsets, in order and apart
    from each other. Of equal new offsets the first counts.
    """
    offsets, first = np.unique(offsets, return_index=True)
    before = np.searchsorted(ranges[:, 0], offsets, side="right") - 1
    known = (before >= 0) & (offsets < ranges[before, 1]) if len(ranges) else np.zeros(len(offsets), dtype=bool)
    new = offsets[~known]
    starts, ends = np.sort(np.append(ranges[:, 0], new)), np.sort(np.append(ranges[:, 1], new + 1))
    apart = starts[1:] != ends[:-1]
    merged = np.column_stack((starts[np.append(True, apart)], ends[np.append(apart, True)])) if len(starts) else ranges
    return np.sort(first[~known]), merged


def _new_records(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = np.frombuffer(state.get[0] if state.exists else b"", dtype=np.int64).reshape(-1, 2)
    for batch in batches:
        rows, ranges = add_offsets(ranges, batch["offset"].to_numpy(np.int64))
        yield batch.iloc[rows].drop(columns=SPAN)
    state.update((ranges.tobytes(),))


def distinct_offsets(records: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) of a stream once, with all columns of the first copy.

    State grows with the gaps in the offsets, by 16 bytes each, not with the records. A
    watermark doesn't pass through: set it on the result. A micro-batch must be read whole,
    as a write does and ``show`` doesn't.
    """
    dealt = records.withColumn(SPAN, F.floor(F.col("offset") / SPAN_OFFSETS))
    return dealt.groupBy("topic", "partition", SPAN).applyInPandasWithState(
        _new_records, records.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout)
