"""Connected components of a large graph, without gathering it anywhere.

Alternates the large-star and small-star steps of Kiveris and others ("Connected components
in MapReduce and beyond", 2014): every node links its larger neighbours, then its smaller
ones, to the smallest node it knows. The number of rounds grows with the logarithm of the
longest chain. Minima are partial aggregates, so a node with very many links is no burden
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.rows import written


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links`` that isn't its own root.

    ``links`` has two columns of one sortable type, a link in each row. The root is the
    smallest node that can be reached. Repeated links, links to itself and both directions
    of a link are fine; links with a null are left out. Rounds are written below ``folder``.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        f"`{a}` is not null and `{b}` is not null and `{a}` <> `{b}`").distinct()
    links = written(links, f"{folder}/links-0")
    before, round_no = None, 0
    while (now := _digest(links)) != before:
        before, round_no = now, round_no + 1
        wide = written(_large_star(links), f"{folder}/large-{round_no}")
        links = written(_small_star(wide), f"{folder}/links-{round_no}")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(lowest.withColumnRenamed("low", "v")).distinct()
