"""Finding benchmark passages in training documents by winnowing.

A text's fingerprints are the smallest k-gram hash in each sliding window of hashes
(Schleimer and others, "Winnowing", 2003). If two texts share a run of at least
``window + k - 1`` words, they share a fingerprint. Documents and benchmark are joined on
fingerprints; for each document that meets an item both texts are then compared in full, so
chance meetings don't count and every shared run is found to its ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.hashing import letter_digit_words, ngrams
from livetally.llm.rows import packed, row_key, small_enough, written
from livetally.session import new_scratch_dir

WINDOW_WORDS = 13
GRAM_WORDS = 5
# A document is contaminated from this share of words inside benchmark passages: 1 in 20.
WORDS_PER_HIT = 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
HITS = "n_hit long, items array<string>"


def word_count(text: Column) -> Column:
    """Words of a text: runs of letters and digits, all characters beyond ASCII included."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[0-9A-Za-z\x{80}-\x{10FFFF}]+")), F.lit(0)).cast("long")


def winnow(hashes: np.ndarray, shared: int) -> np.ndarray:
    """The different fingerprints of a word-hash sequence.

    Any two sequences with a common run of ``shared`` words have a fingerprint in common.
    Sequences of fewer words have none.
    """
    k = min(GRAM_WORDS, shared)
    grams = ngrams(hashes, k)
    window = shared - k + 1
    if len(grams) < window:
        return grams[:0]
    return np.unique(np.lib.stride_tricks.sliding_window_view(grams, window).min(axis=1))


def fingerprints(text: Column, shared: list[int]) -> Column:
    """Fingerprints of each text for every guaranteed run length in ``shared``, as longs."""
    def select(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = letter_digit_words()
        for batch in batches:
            hashes = (words.words((t or "").encode()) for t in batch)
            yield pd.Series([np.concatenate([winnow(h, n) for n in shared]).view("int64") for h in hashes], dtype=object)

    return F.pandas_udf(select, "array<long>")(text)


def _words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode().lower())


def _extend(text: str | None, items: list, window: int) -> tuple[int, list[str]]:
    """How many words of ``text`` lie in a window of any item, and the ids of items with such windows."""
    by_length: dict[int, dict[bytes, set]] = {}
    for item in items:
        words = _words(item["text"])
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            by_length.setdefault(n, {}).setdefault(b" ".join(words[i:i + n]), set()).add(item["item_id"])
    words = _words(text)
    hit, found = np.zeros(len(words) + 1, dtype=np.int64), set()
    for n, windows in by_length.items():
        for i in range(len(words) - n + 1):
            ids = windows.get(b" ".join(words[i:i + n]))
            if ids:
                found |= ids
                hit[i] += 1
                hit[i + n] -= 1
    return int((np.cumsum(hit) > 0).sum()), sorted(x for x in found if x is not None)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``key`` (see ``rows.row_key``), ``n_hit`` and ``items`` for documents with benchmark passages.

    A passage is any run of ``window`` words of an item, or a shorter item as a whole; case
    and punctuation don't count. ``n_hit`` counts the document's words inside passages, and
    ``items`` lists the ids of their items as text, sorted. Items without words match
    nothing; items without an id hit words but aren't listed. Repeated rows give one row.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text", word_count(F.col("text")).alias("n")).where("n > 0")
    items = written(items.distinct(), new_scratch_dir(docs.sparkSession, "benchmark"))
    shortest = items.where(F.col("n") < window).agg(F.min("n")).first()[0]
    # Short items need a shorter guaranteed run, which selects more fingerprints.
    shared = [window] if shortest is None else [window, shortest]
    item_key = F.xxhash64("item_id", "text")
    item_prints = items.select(item_key.alias("item"), F.explode(fingerprints(F.col("text"), shared)).alias("print"))
    doc_prints = docs.select(row_key().alias("key"), F.explode(fingerprints(F.col("text"), shared)).alias("print"))
    met = doc_prints.join(small_enough(item_prints.distinct()), "print").select("key", "item").distinct()
    texts = items.select(item_key.alias("item"), F.struct("item_id", "text").alias("benchmark_item"))
    met = met.join(small_enough(texts, 10_000), "item").groupBy("key").agg(F.collect_list("benchmark_item").alias("met"))
    met = written(met, new_scratch_dir(docs.sparkSession, "benchmark-meetings"))

    def extend(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, met_items in batches:
            yield pd.DataFrame([_extend(t, m, window) for t, m in zip(texts, met_items)], columns=["n_hit", "items"])

    both = docs.select(row_key().alias("key"), "text").join(small_enough(met, 10_000), "key")
    hits = both.select("key", F.pandas_udf(extend, HITS)("text", "met").alias("hits")).select("key", "hits.*")
    return hits.where("n_hit > 0").dropDuplicates(["key"])


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """True from one word in ``WORDS_PER_HIT`` inside benchmark passages."""
    return (n_hit > 0) & (n_hit * WORDS_PER_HIT >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without contaminated documents. Columns and texts stay as they are."""
    hits = written(benchmark_hits(docs, benchmark, window).select("key", "n_hit"), new_scratch_dir(docs.sparkSession, "benchmark-hits"))
    marked = packed(docs).join(small_enough(hits), "key", "left")
    return marked.where(F.col("n_hit").isNull() | ~contaminated(F.col("n_hit"), word_count(F.col("row.text")))).select("row.*")
