"""Quality rules and a hashed n-gram likelihood ratio.

The rules count what junk has too much of: symbols, repeated lines, repeated passages. The
ratio compares two multinomial distributions of hashed word n-grams, one of trusted
documents and one of the whole corpus: a document made of n-grams that trusted text rarely
has scores low. It is a mean over the document's n-grams, so length doesn't matter, and one
fixed threshold decides for every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.hashing import ngrams, white_space_words

BUCKETS = 1 << 16
# N-grams counted at a time.
BUFFER = 1 << 20
NGRAM_WORDS = (1, 2)
# Mean log ratio per n-gram, in nats, from which a document is kept.
MIN_RATIO = -0.12

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = "\t\n\v\f\r "

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"


def _features(words: np.ndarray) -> np.ndarray:
    return (np.concatenate([ngrams(words, n) for n in NGRAM_WORDS]) % np.uint64(BUCKETS)).astype(np.int64)


def learn_ratio(docs: DataFrame, trusted: str) -> np.ndarray:
    """Log ratio of each n-gram bucket's probability in trusted documents to that in all of them.

    ``docs`` has ``text`` and the boolean column named by ``trusted``; null counts as false.
    Each task sends one row per bucket. Without trusted documents every ratio is 0.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = white_space_words(fold_case=False)
        counts = np.zeros((2, BUCKETS), dtype=np.int64)
        waiting, size = ([], []), [0, 0]

        def add(which: int) -> None:
            counts[which] += np.bincount(np.concatenate(waiting[which]), minlength=BUCKETS)
            waiting[which].clear()
            size[which] = 0

        for batch in batches:
            for text, good in zip(batch["text"], batch["good"]):
                waiting[int(good)].append(_features(words.words((text or "").encode())))
                size[int(good)] += len(waiting[int(good)][-1])
                if size[int(good)] >= BUFFER:
                    add(int(good))
        for which in (0, 1):
            if waiting[which]:
                add(which)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": counts.sum(axis=0), "good": counts[1]})

    flagged = docs.select("text", F.coalesce(F.col(trusted), F.lit(False)).alias("good"))
    rows = flagged.mapInPandas(count, "bucket long, n long, good long").groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total, good = np.ones(BUCKETS), np.ones(BUCKETS)
    for r in rows.collect():
        total[r.bucket] += r.n
        good[r.bucket] += r.good
    if good.sum() == BUCKETS:
        return np.zeros(BUCKETS)
    return np.log(good / good.sum()) - np.log(total / total.sum())


def _repeated_words(words: np.ndarray) -> int:
    """Words inside windows that occur at least twice."""
    windows = ngrams(words, REPEAT_WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.unique(np.concatenate((order[1:][same], order[:-1][same])))
    cover[starts] += 1
    cover[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(cover) > 0).sum())


def _repeated_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measures(text: Column, ratio: np.ndarray) -> Column:
    """A struct ``COUNTS`` for each text; null counts as empty, and a text without words has ratio 0.

    ``word_chars`` counts characters that aren't white space, ``n_symbols`` those of
    ``SYMBOLS``, ``n_dup_lines`` non-blank lines equal to an earlier one, and
    ``n_repeat_words`` the words in eight-word windows that occur twice or more.
    """
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hasher = white_space_words(fold_case=False)
        for batch in batches:
            rows = []
            for text in batch:
                text = text or ""
                words = hasher.words(text.encode())
                mean = float(ratio[_features(words)].mean()) if len(words) else 0.0
                rows.append((len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
                             _repeated_lines(text), _repeated_words(words), mean))
            yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"])

    return F.pandas_udf(measure, COUNTS)(text)


def fails_rules(n_words: Column, n_repeat_words: Column) -> Column:
    """True for texts under ``MIN_WORDS`` words or with over ``MAX_REPEAT_PERCENT`` % repeated words."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
