"""A quality classifier trained without labels.

Several simple labellers look at a document; each says good, bad or nothing. They overlap and
err, so expectation-maximisation estimates from their agreement how often each is right
(Dawid and Skene, 1979). The documents' posterior probabilities then train a linear scorer
on hashed byte trigrams, which also decides where the labellers say nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.hashing import mix

FEATURES = 1 << 14
ROUNDS = 3
# Parts in which the weights are averaged, so that several tasks share the work.
SLICES = 32
STEP = 0.5
SCALE = 20.0
BATCH_DOCS = 128
PIECE_BYTES = 1 << 20
MIN_WORDS = 20
# Documents that the scorer gives at least this probability are kept.
MIN_QUALITY = 0.3

# Frequent words of English, German, French and Spanish prose.
FUNCTION_WORDS = frozenset(b"""
    a and are as at be by for from in is it of on that the this to was with
    auf das dem den der des die ein eine im ist mit nicht sich und von zu
    dans elle et la le les pas pour qui sur un une
    al como con del el en los las no para por que se su y
""".split())
_SYMBOLS = b"#*$%&|<>"
_MARKS = b".,;:!?" + _SYMBOLS
_CAPITALS = bytes(range(65, 91))
_CLOSING = re.compile(rb"[.,;:](?=\s|$)")


def label(text: str | None) -> str:
    """The votes of all labellers: ``+`` good, ``-`` bad, ``?`` nothing.

    In order: many symbols, mostly capitals, words repeated at once, many exclamation marks,
    few different words, and function words in clauses of usual length. Only the last one can
    say good. Texts under ``MIN_WORDS`` words get no votes.
    """
    data = (text or "").encode()
    n = len(data.split())
    if n < MIN_WORDS:
        return "??????"
    size = len(data) - n
    plain = data.lower().translate(None, _MARKS).split()
    bad = (len(data) - len(data.translate(None, _SYMBOLS)) > 0.03 * size, len(data) - len(data.translate(None, _CAPITALS)) > 0.4 * size,
           sum(map(eq, plain, plain[1:])) > 0.2 * n, data.count(b"!") > 0.3 * n, len(set(plain)) < 2 * n ** 0.5)
    function = sum(map(FUNCTION_WORDS.__contains__, plain)) / n
    closing = len(_CLOSING.findall(data)) / n
    usual = "-" if function < 0.02 else "+" if function > 0.1 and 0.05 < closing < 0.3 else "?"
    return "".join("-" if x else "?" for x in bad) + usual


def votes(text: Column) -> Column:
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(label)

    return F.pandas_udf(vote, "string")(text)


def estimate(patterns: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """Probability of "good" for each vote pattern, and each labeller's accuracy.

    ``patterns`` says how many documents got each pattern. There are at most 3 to the power of
    the number of labellers. For good and for bad documents it estimates how often a labeller
    says good, bad or nothing. The first guess is that a document is bad if any labeller says
    so. The accuracy is the share of a labeller's votes that agree with the result.
    """
    if not patterns:
        return {}, np.empty(0)
    names = sorted(patterns)
    says = np.array([[[v == x for x in "+-?"] for v in p] for p in names], dtype=float)
    n = np.array([patterns[p] for p in names], dtype=float)
    good = np.where(says[:, :, 1].any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        prior = (n @ good + 1) / (n.sum() + 2)
        logs = [np.log((np.tensordot(n * part, says, 1) + 1) / ((n * part).sum() + 3)) for part in (good, 1 - good)]
        odds = np.log(prior / (1 - prior)) + np.tensordot(says, logs[0] - logs[1], 2)
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    agree = n @ (says[:, :, 0] * good[:, None] + says[:, :, 1] * (1 - good)[:, None])
    return dict(zip(names, good.tolist())), (agree + 1) / (n @ says[:, :, :2].sum(axis=2) + 1)


def _features(text: str | None) -> np.ndarray:
    """Shares of hashed byte trigrams, times ``SCALE``, then the variety of trigrams and a constant 1.

    Variety is the number of different trigrams over the root of their number, in tenths and at
    most 1; repetitive texts have little. A text of fewer than three bytes has zeros.
    """
    data, counts = np.frombuffer((text or "").encode(), dtype=np.uint8), np.zeros(FEATURES)
    for at in range(0, len(data) - 2, PIECE_BYTES):
        part = data[at:at + PIECE_BYTES + 2].astype(np.uint64)
        grams = mix(part[:-2] << np.uint64(16) | part[1:-1] << np.uint64(8) | part[2:]) % np.uint64(FEATURES)
        counts += np.bincount(grams.astype(np.int64), minlength=FEATURES)
    total = max(1.0, counts.sum())
    variety = min(1.0, np.count_nonzero(counts) / total ** 0.5 / 10)
    return np.concatenate((counts * (SCALE / total), (SCALE * variety, 1.0)))


def train(docs: DataFrame) -> np.ndarray:
    """Weights of the linear scorer, one per feature, from ``text`` and ``good`` (a probability) of ``docs``.

    Each round uses another part of the documents. All tasks start it from the same weights,
    and their results are averaged by the number of documents.
    """
    weights = np.zeros(FEATURES + 2)
    for round_no in range(ROUNDS):
        def learn(batches: Iterator[pd.DataFrame], before=weights) -> Iterator[pd.DataFrame]:
            now, slopes, n = before.copy(), np.full(len(before), 1e-3), 0
            for batch in batches:
                for at in range(0, len(batch), BATCH_DOCS):
                    part = batch.iloc[at:at + BATCH_DOCS]
                    x = np.stack([_features(t) for t in part["text"]])
                    slope = (part["good"].to_numpy() - 1 / (1 + np.exp(-x @ now))) @ x / len(part)
                    slopes += slope ** 2
                    now += STEP * slope / np.sqrt(slopes)
                    n += len(part)
            if n:
                parts = np.array_split(now, SLICES)
                yield pd.DataFrame({"slice": range(SLICES), "weights": parts, "n": float(n)})

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == round_no).select("text", "good")
        results = part.mapInPandas(learn, "slice int, weights array<double>, n double")
        mean = results.groupBy("slice").agg(Summarizer.mean(array_to_vector("weights"), F.col("n")).alias("weights")).orderBy("slice").collect()
        if mean:
            weights = np.concatenate([row.weights.toArray() for row in mean])
    return weights


def quality(text: Column, weights: np.ndarray) -> Column:
    """Probability of good quality for each text; null counts as empty."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([1 / (1 + np.exp(-(_features(t) @ weights))) for t in batch], dtype=float)

    return F.pandas_udf(score, "double")(text)


def learn_quality(docs: DataFrame) -> np.ndarray:
    """Scorer weights from the column ``text`` of ``docs``, without any labels.

    Documents that no labeller judges take no part in training. Without documents all scores
    are one half.
    """
    voted = docs.select("text", votes(F.col("text")).alias("votes")).where("votes like '%+%' or votes like '%-%'")
    patterns = {r.votes: r["count"] for r in voted.groupBy("votes").count().collect()}
    good, _ = estimate(patterns)
    table = docs.sparkSession.createDataFrame(list(good.items()), "votes string, good double")
    return train(voted.join(F.broadcast(table), "votes"))
