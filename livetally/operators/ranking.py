"""Ranking operators: top k overall, top n per group, and an approximate top k.

Order everywhere: count descending, then key ascending by code point with null last
(Spark compares strings as UTF-8 bytes, which is code point order). Cuts are exact.
"""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _order(n_col: str, key_col: str):
    return [F.desc(n_col), F.asc_nulls_last(key_col)]


def top_k(counts: DataFrame, key_col: str, n_col: str = "n", k: int = 10,
          rank_col: str = "rank") -> DataFrame:
    """The k first rows by (n desc, key asc, nulls last) with a 1-based rank.

    Planned as TakeOrderedAndProject: each task keeps its own k best, and the final merge
    sees at most k rows per task.
    """
    best = counts.orderBy(*_order(n_col, key_col)).limit(k)
    w = Window.orderBy(*_order(n_col, key_col))
    return best.select(F.row_number().over(w).alias(rank_col), key_col, n_col)


def top_n_per_group(counts: DataFrame, group_col: str | list[str], key_col: str, n_col: str = "n", n: int = 20,
                    rank_col: str = "rank") -> DataFrame:
    """Per group, the n first rows by (n desc, key asc, nulls last), with a 1-based rank.

    ``group_col`` is one column or a list. The rank filter becomes a WindowGroupLimit,
    applied inside each task before the shuffle on the group, so a group with millions of
    keys ships at most n rows per task.
    """
    groups = [group_col] if isinstance(group_col, str) else list(group_col)
    w = Window.partitionBy(*groups).orderBy(*_order(n_col, key_col))
    return (counts.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .select(*groups, rank_col, key_col, n_col))


def _summary_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("item", key_type), T.StructField("n", T.LongType())])


def _reduce(counter: Counter, capacity: int) -> Counter:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest count, keep ``capacity`` items.

    Items that tie with the cut stay at 0 while there is room, so equal counts leave no gap.
    """
    if len(counter) <= capacity:
        return counter
    largest = counter.most_common(capacity + 1)
    cut = largest[-1][1]
    return Counter({k: v - cut for k, v in largest[:-1]})


def frequent_items(items: DataFrame, key_col: str, eps: float) -> DataFrame:
    """Mergeable Misra-Gries summaries, one per task, summed per item.

    Each task keeps at most ``ceil(1/eps)`` counters (plus one Arrow batch) however large
    its input, so only bounded summaries are shuffled. Every estimate n satisfies
    ``c - eps * N <= n <= c`` for the item's true count c over N input rows.
    Columns: item, n.
    """
    capacity = math.ceil(1.0 / eps)
    key_type = items.schema[key_col].dataType
    schema = _summary_schema(key_type)

    def summarize(batches):
        counter: Counter = Counter()
        for pdf in batches:
            counter.update(pdf[key_col].tolist())
            if len(counter) > 4 * capacity:
                counter = _reduce(counter, capacity)
        counter = _reduce(counter, capacity)
        if counter:
            yield pd.DataFrame({"item": list(counter.keys()), "n": list(counter.values())})

    summaries = items.select(key_col).mapInPandas(summarize, schema)
    return summaries.groupBy("item").agg(F.sum("n").alias("n"))


def approx_top_k(items: DataFrame, key_col: str, k: int = 10, eps: float = 0.0005,
                 out_key: str | None = None) -> DataFrame:
    """Approximate top k of an item column (one row per occurrence), error at most eps * N.

    With eps = 0 the exact top k is returned. Otherwise every returned estimate is within
    eps * N of the true count, and every item whose count exceeds the true k-th largest by
    more than 2 * eps * N is returned. Columns: rank, item (named ``out_key``), n.
    """
    out_key = out_key or key_col
    if eps <= 0:
        counts = items.groupBy(key_col).agg(F.count(F.lit(1)).alias("n"))
        return top_k(counts.withColumnRenamed(key_col, out_key), out_key, "n", k)
    est = frequent_items(items, key_col, eps).withColumnRenamed("item", out_key)
    return top_k(est, out_key, "n", k)
