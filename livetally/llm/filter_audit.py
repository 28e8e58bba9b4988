"""How document filters overlap, and what each order of applying them removes.

Five filters are audited: A few words, B repetitive words, C many capitals, D symbols of markup
or code, E a copy of a document with a smaller id. Each document gets one bit per filter that it
fails. All that is asked of any order of the filters then follows from how many documents have
each of the 32 combinations, and such counts add up over tasks.

Only copies need the texts side by side. A counting Bloom filter goes first: two cells are counted
for each text's hash, partly inside the tasks, and a text with a cell that nobody else hit is
unique for certain. Only the others are shuffled, to find the smallest id of each full text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.rows import written
from livetally.session import new_scratch_dir

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COPY = 1 << FILTERS.index("E")

# Cells of the Bloom filter per text, and the most there are. A cell takes one bit when it is sent
# to the tasks, so that is 128 MB at most. With more than about 2**27 texts the cells fill up and
# clear fewer of them; the result stays exact.
CELLS_PER_TEXT = 16
MAX_CELLS = 1 << 30
BUCKET_CELLS = 1 << 15
PIECE_BYTES = 1 << 20

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a null text is an empty one."""
    def check(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_failures(t or "") for t in batch], dtype="int32")

    return F.pandas_udf(check, "int")(text)


def _failures(text: str) -> int:
    data = text.encode()
    n_words, distinct, at = 0, set(), 0
    while at < len(data):
        end = at + PIECE_BYTES
        while end < len(data) and not data[end:end + 1].isspace():
            end += 1
        words = data[at:end].split()
        n_words += len(words)
        distinct.update(words)
        at = end
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (n_words < MIN_WORDS, 100 * len(distinct) < MIN_DISTINCT_PERCENT * n_words,
              100 * capitals > MAX_CAPITALS_PERCENT * len(text), len(data.translate(None, SYMBOLS)) < len(data))
    return sum(1 << i for i, f in enumerate(failed) if f)


def _cells(text_hash: Column, n_cells: int) -> list[Column]:
    """Two cells for a hash; ``n_cells`` is a power of two."""
    return [h.bitwiseAND(F.lit(n_cells - 1).cast("long")) for h in (text_hash, F.xxhash64(text_hash))]


def crowded_cells(hashes: DataFrame, n_texts: int) -> np.ndarray:
    """The Bloom filter over the only column of ``hashes``: one bit per cell, set if it was hit twice or more."""
    n_cells = min(MAX_CELLS, max(BUCKET_CELLS, 1 << (CELLS_PER_TEXT * n_texts - 1).bit_length()))
    (name,) = hashes.columns
    hits = hashes.select(F.explode(F.array(*_cells(F.col(name), n_cells))).alias("cell")).groupBy("cell").agg(F.count("*").alias("hits"))
    bucket, bit = F.floor(F.col("cell") / BUCKET_CELLS).cast("int"), F.col("cell") % BUCKET_CELLS
    buckets = hits.where("hits > 1").groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    crowded = np.zeros((n_cells // BUCKET_CELLS, BUCKET_CELLS // 8), dtype=np.uint8)
    for row in buckets.toLocalIterator():
        crowded[row.bucket] = np.frombuffer(row.bits, dtype=np.uint8)
    return crowded.ravel()


def maybe_repeated(text_hash: Column, crowded: np.ndarray) -> Column:
    """False if the text with this hash is unique for certain."""
    def look_up(one: pd.Series, two: pd.Series) -> pd.Series:
        hit = np.ones(len(one), dtype=bool)
        for cells in (one.to_numpy(), two.to_numpy()):
            hit &= (crowded[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return pd.Series(hit)

    return F.pandas_udf(look_up, "boolean")(*_cells(text_hash, len(crowded) * 8))


def failed_filters(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the bits of the failed filters, for each row of ``docs``.

    A row without an id is no copy of others and others are no copies of it. Rows that repeat
    an id and its text aren't copies of each other.
    """
    folder = new_scratch_dir(docs.sparkSession, "filter-audit")
    text = F.coalesce("text", F.lit(""))
    key = F.xxhash64("doc_id", text)
    marked = written(docs.select(key.alias("key"), "doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                                 F.xxhash64(text).alias("hash"), text_failures(F.col("text")).alias("failed")), f"{folder}/marked")
    crowded = crowded_cells(marked.select("hash"), marked.count())
    repeats = docs.where("doc_id is not null").select("doc_id", text.alias("text")).where(maybe_repeated(F.xxhash64("text"), crowded))
    first = repeats.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select(key.alias("key"), F.lit(True).alias("first"))
    copy = F.col("doc_id").isNotNull() & maybe_repeated(F.col("hash"), crowded) & F.col("first").isNull()
    return marked.join(first, "key", "left").select("doc_id", "part", F.col("failed").bitwiseOR(F.when(copy, COPY).otherwise(0)).alias("failed"))


def _effects() -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """Every order and step, and per measure which of the 32 combinations count there."""
    steps, before, own = [], [], []
    for order in permutations(range(len(FILTERS))):
        for at, f in enumerate(order):
            steps.append(("".join(FILTERS[i] for i in order), at + 1, f))
            before.append(sum(1 << i for i in order[:at]))
            own.append(1 << f)
    combination, before, own = np.arange(1 << len(FILTERS)), np.array(before)[:, None], np.array(own)[:, None]
    here, gone = combination & own != 0, combination & before != 0
    return pd.DataFrame(steps, columns=["filter_order", "step", "filter"]), {
        "kept": ~here & ~gone, "removed": here & ~gone, "redundant": here & gone, "unique_fails": combination == own}


def order_effects(combinations: DataFrame) -> DataFrame:
    """What each step of each order does in each part, from the counts of the combinations.

    ``combinations`` has ``part``, ``failed``, ``docs``, ``good`` and ``toxic``, the last three counts.
    """
    def effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, counted = _effects()
        for batch in batches:
            for part, rows in zip(batch["part"], batch["rows"]):
                docs, good, toxic = np.zeros((3, 1 << len(FILTERS)), dtype=np.int64)
                for r in rows:
                    docs[r["failed"]], good[r["failed"]], toxic[r["failed"]] = r["docs"], r["good"], r["toxic"]
                out = steps.assign(part=part, good_lost=counted["removed"] @ good, toxic_lost=counted["removed"] @ toxic,
                                   **{name: which @ docs for name, which in counted.items()})
                yield out.assign(shapley=out.groupby("filter")["removed"].transform("sum"))[["part", "filter_order", "step", *COUNTS]]

    parts = combinations.groupBy("part").agg(F.collect_list(F.struct("failed", "docs", "good", "toxic")).alias("rows"))
    return parts.mapInPandas(effects, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """For each value of the column ``part``, order of the five filters and step in it: what the step removes.

    ``docs`` has ``doc_id``, ``text`` and ``part`` (null counts as an empty string), ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``. Counts of documents: ``kept`` after the step, ``removed``
    by it, ``redundant`` (fails its filter but was removed earlier), ``unique_fails`` (fails its
    filter and no other), ``good_lost`` and ``toxic_lost`` (removed here and labelled so; one such
    label of several is enough). ``shapley`` is what the step's filter removes, summed over all
    120 orders. Repeated rows count one by one. No documents give no rows.
    """
    labelled = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    failed = failed_filters(docs, part).join(labelled, "doc_id", "left")
    return order_effects(failed.groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
