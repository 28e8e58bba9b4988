"""livetally: live-stream chat and gift analytics on Spark.

Decodes a partitioned message log of chat messages and gift events, splits chat into
words, names gifts from a dictionary, and keeps all-time and sliding-window leaderboards
of words, rooms, nicknames and gifts, with the same operators for batch tables and
Structured Streaming. It also audits log offsets, computes vehicle speeds between
ordered readings, and loads user and school tables into a warehouse.

The few helpers that run inside Python workers (word segmentation, frequent-item
summaries, per-vehicle stream state) are pickled by value, so executors need only
PySpark, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
