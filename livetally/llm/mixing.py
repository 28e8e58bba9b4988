"""Mixing sources to target weights by temperature, with built-in functions only.

Each source has a share of all tokens. Raising the shares to an exponent between 0 and 1 and
normalising them flattens the mix: 1 leaves it as it is, 0 gives all sources equal weight.
The exponent is found by bisection. The weights are then realised within a token budget:
every source is cut into blocks of documents by hash, and each pass over a source takes its
blocks in an order of its own, the last pass only as many as the budget allows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livetally.llm.rows import packed, small_enough, written
from livetally.session import new_scratch_dir

# Blocks per source. A source meets its quota to within half a block or one document.
BLOCKS = 4096
MAX_REPEATS = 4.0
# Exponents tried in one job, and jobs: the exponent is exact to 1 / 16 ** 6.
CUTS, ROUNDS = 16, 6


def token_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def find_exponent(totals: DataFrame, budget_ratio: float, max_repeats: float, min_entropy: float | None = None) -> float:
    """The exponent for ``totals``, a row with ``tokens`` for each source.

    It is the smallest one in [0, 1] that reads no source more than ``max_repeats`` times when
    ``budget_ratio`` times all tokens are drawn. If ``min_entropy`` (in bits) is given, it is
    the largest one whose weights have at least that entropy instead, or 0 if none has.
    """
    total = totals.agg(F.sum("tokens")).first()[0]
    if not total:
        return 1.0
    shares = totals.where("tokens > 0").select((F.col("tokens") / total).alias("p"))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / CUTS for i in range(CUTS + 1)]
        sums = shares.agg(*[F.sum(F.pow("p", F.lit(a))).alias(f"z{i}") for i, a in enumerate(tried)],
                          *[F.sum(F.pow("p", F.lit(a)) * F.log2("p")).alias(f"l{i}") for i, a in enumerate(tried)],
                          *[F.max(F.pow("p", F.lit(a - 1))).alias(f"m{i}") for i, a in enumerate(tried)]).first()
        if min_entropy is None:
            flat = [budget_ratio * sums[f"m{i}"] / sums[f"z{i}"] > max_repeats for i in range(CUTS + 1)]
        else:
            flat = [math.log2(sums[f"z{i}"]) - a * sums[f"l{i}"] / sums[f"z{i}"] >= min_entropy for i, a in enumerate(tried)]
        # ``flat`` is true up to some exponent and false after it
        last = max((i for i, x in enumerate(flat) if x), default=None)
        if last is None:
            return low
        if last == CUTS:
            return high
        low, high = tried[last], tried[last + 1]
    return high if min_entropy is None else low


def block_plan(blocks: DataFrame, budget_tokens: int | None = None, max_repeats: float = MAX_REPEATS,
               min_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """How often each block is read: ``blocks`` (``source``, ``block``, ``tokens``) plus ``passes`` and ``weight``.

    ``weight`` is the source's share of what is drawn. The budget defaults to all tokens. What a
    source can't give within ``max_repeats`` passes is shared out among the others by their
    weights; the budget is missed only if no source can give more. A source's
    last pass takes the blocks that come first in that pass's order, as long as more than half
    of the next one fits the quota.
    """
    totals = written(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), new_scratch_dir(blocks.sparkSession, "source-tokens"))
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget_tokens is None else budget_tokens
    exponent = find_exponent(totals, budget / total if total else 0.0, max_repeats, min_entropy)
    raised = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / F.lit(max(total, 1)), F.lit(exponent))).otherwise(0.0)
    norm = totals.agg(F.sum(raised)).first()[0] or 1.0
    asked = totals.select("source", F.col("tokens").alias("size"), (raised / norm).alias("asked"), (F.col("tokens") * F.lit(float(max_repeats))).alias("most"))
    drawn = F.least(F.col("asked") * F.lit(_scale(asked, budget)), F.col("most"))
    reached = asked.agg(F.sum(drawn)).first()[0] or 1.0
    quotas = asked.select(F.col("source").alias("of"), "size", drawn.alias("quota"), (drawn / reached).alias("weight"))
    quota = F.col("quota")
    full = F.when(F.col("size") > 0, F.floor(quota / F.col("size"))).otherwise(0)
    joined = blocks.join(small_enough(quotas), F.col("source").eqNullSafe(F.col("of"))).withColumn("full", full).withColumn(
        "rest", quota - F.col("full") * F.col("size"))
    order = Window.partitionBy("source").orderBy(pass_order("source", "block", F.col("full") + 1, seed), "block")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("tokens")
    last = (F.col("tokens") > 0) & (before + F.col("tokens") / 2 < F.col("rest"))
    return joined.select("source", "block", "tokens", (F.col("full") + last.cast("int")).cast("int").alias("passes"), "weight")


def _scale(asked: DataFrame, budget: float) -> float:
    """The number of tokens by which to multiply the weights ``asked`` so that the budget is met, though no source gives more than ``most``."""
    scale = float(budget)
    while True:
        full = F.col("asked") * F.lit(scale) >= F.col("most")
        given, free = asked.agg(F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("asked")))).first()
        wanted = (budget - given) / free if free else scale
        if wanted <= scale * (1 + 1e-9):
            return scale
        scale = wanted


def pass_order(source: str, block: str, number: Column, seed: int) -> Column:
    """A block's place in a pass: each pass has an order of its own."""
    return F.xxhash64(F.lit(seed), F.col(source), F.col(block), number.cast("int"))


def mixed(docs: DataFrame, budget_tokens: int | None = None, max_repeats: float = MAX_REPEATS,
          min_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """A training mix of ``docs``: ``row``, ``n_tokens``, ``weight``, ``pass`` and ``place``, one row for each reading.

    ``row`` is the whole row of ``docs``, which needs ``doc_id``, ``text`` and ``source``.
    Reading the mix by ``pass`` and ``place`` takes the blocks of all sources in random order.
    A null source is a source of its own. Documents without a word have no weight and are
    left out, as are those that the budget has no room for.
    """
    rows = packed(docs).select("row", F.col("row.source").alias("source"), F.pmod("key", F.lit(BLOCKS)).cast("int").alias("block"),
                               token_count(F.col("row.text")).alias("n_tokens"))
    sizes = written(rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), new_scratch_dir(docs.sparkSession, "blocks"))
    plan = written(block_plan(sizes, budget_tokens, max_repeats, min_entropy, seed), new_scratch_dir(docs.sparkSession, "block-plan"))
    plan = plan.where("passes > 0").select(F.col("source").alias("of"), F.col("block").alias("in"), "passes", "weight")
    read = rows.where("n_tokens > 0").join(small_enough(plan), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    return read.select("row", "n_tokens", "weight", F.explode(F.sequence(F.lit(1), "passes")).alias("pass"), "source", "block").select(
        "row", "n_tokens", "weight", "pass", pass_order("source", "block", F.col("pass"), seed).alias("place"))
