"""Log probability of texts under a hashed maximum-entropy language model.

A word's probability has two factors. The first is the probability of its class given the
words before it: a softmax over ``CLASSES`` classes whose inputs are hashed n-gram and skip
features, trained by gradient updates that run inside the tasks and are averaged between
rounds. The second is the word's share of its class.

Words are classed by frequency. The frequent ones, at most ``FREQUENT`` of them, are sent to
every task. All others form the last class. How often each of those occurs is looked up by a
join, which has no hot keys, as no frequent word takes part. That class also holds words
never seen in training; their share is estimated from the words seen once or twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.hashing import WordHasher, mix, white_space_words
from livetally.llm.rows import written
from livetally.session import new_scratch_dir

FREQUENT = 1 << 18
CLASSES = 32
# The fewest rows of feature weights. Their number grows with the square root of the training
# tokens, as different contexts do.
FEATURES = 1 << 14
# Feature rows sent as one value when gradients are averaged.
SLICE = 256
ROUNDS = 2
STEP = 0.4
BATCH_TOKENS = 1 << 14
# The token that ends every text.
END = np.uint64(0xE0F)

PARTS = "n_tokens long, n_known long, log_counts double, log_model double, rare array<long>"


@dataclass
class Vocabulary:
    """Frequent words in order of their hash, and what is known of all training tokens."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int
    discount: float

    @property
    def class_tokens(self) -> np.ndarray:
        out = np.bincount(self.classes, weights=self.counts, minlength=CLASSES).astype(float)
        out[-1] = self.rare_tokens
        return out

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word, or ``len(self.words)`` if it isn't a frequent one."""
        at = np.searchsorted(self.words, hashes)
        known = self.words[np.minimum(at, len(self.words) - 1)] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        return np.where(known, at, len(self.words))


def _tokens(texts: pd.Series, words: WordHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of several texts at a time, with the position where each text starts."""
    parts, starts, size = [], [], 0
    for text in texts:
        found = np.append(words.words((text or "").encode()), END)
        parts.append(found)
        starts.append(size)
        size += len(found)
        if size >= 1 << 18:
            yield np.concatenate(parts), np.array(starts)
            parts, starts, size = [], [], 0
    if parts:
        yield np.concatenate(parts), np.array(starts)


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` (its hash) and ``n`` for all tokens of the only column of ``texts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = white_space_words()
        waiting, size = [], 0
        for batch in batches:
            for tokens, _ in _tokens(batch.iloc[:, 0], words):
                waiting.append(tokens)
                size += len(tokens)
                if size >= 1 << 21:
                    yield _counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield _counted(waiting)

    return texts.mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def _counted(parts: list[np.ndarray]) -> pd.DataFrame:
    tokens, n = np.unique(np.concatenate(parts), return_counts=True)
    return pd.DataFrame({"token": tokens.view(np.int64), "n": n})


def build_vocabulary(counts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The frequent words of a table of counts, and the table of all others.

    Words seen once are never frequent: they stand for what a new text may bring.
    """
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("least"), F.sum("n").alias("tokens"))
    least, room = None, FREQUENT
    levels = levels.orderBy(F.desc("level")).collect()
    for row in levels:
        room -= row.words
        if room < 0 or row.least < 2:
            break
        least = row.least
    frequent = F.lit(False) if least is None else F.col("n") >= least
    found = counts.where(frequent).toPandas()
    words, n = found["token"].to_numpy(np.int64).view(np.uint64), found["n"].to_numpy(np.int64)
    order = np.argsort(words)
    words, n = words[order], n[order]
    ones, twos = counts.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    tokens, distinct = sum(r.tokens for r in levels), sum(r.words for r in levels)
    vocabulary = Vocabulary(words, n, _frequency_classes(n), tokens, distinct, tokens - int(n.sum()), distinct - len(n),
                            min(0.9, max(0.1, ones / max(1, ones + 2 * twos))))
    return vocabulary, counts.where(~frequent)


def _frequency_classes(n: np.ndarray) -> np.ndarray:
    """One class for each of the most frequent words, then classes over ever longer ranges of ranks."""
    single = CLASSES // 2
    ranks = np.empty(len(n), dtype=np.int64)
    ranks[np.argsort(-n, kind="stable")] = np.arange(len(n))
    spread = np.log(np.maximum(ranks, single) / single) / np.log(max(len(n), single + 1) / single)
    return np.where(ranks < single, ranks, single + np.floor(spread * (CLASSES - 1 - single)).astype(np.int64))


def _features(ids: np.ndarray, classes: np.ndarray, starts: np.ndarray, n_features: int) -> np.ndarray:
    """Rows of the weight table for each token: the word before, the two classes before, and two skips."""
    first = np.zeros(len(ids), dtype=bool)
    first[starts] = True
    place = np.arange(len(ids)) - np.maximum.accumulate(np.where(first, np.arange(len(ids)), 0))

    def before(values: np.ndarray, k: int) -> np.ndarray:
        out = np.full(len(values), -1, dtype=np.int64)
        out[k:] = values[:-k] if len(values) > k else out[k:]
        out[place < k] = -1
        return out.astype(np.uint64)

    one, two, three = (before(classes, k) for k in (1, 2, 3))
    keys = (before(ids, 1), one * np.uint64(1009) + two, before(ids, 2), one * np.uint64(1009) + three)
    salted = np.stack([mix(k * np.uint64(8) + np.uint64(i)) for i, k in enumerate(keys)])
    return (salted & np.uint64(n_features - 1)).astype(np.int64)


def _log_softmax(rows: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    scores = bias + weights.take(rows[0], axis=0)
    for r in rows[1:]:
        scores += weights.take(r, axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.einsum("tc->t", np.exp(scores)))[:, None]


def _updates(texts: pd.Series, words: WordHasher, vocabulary: Vocabulary, model: tuple[np.ndarray, np.ndarray],
             slopes: np.ndarray, seen: np.ndarray) -> None:
    """Gradient steps on the weights of ``model`` in place, a small batch of tokens at a time."""
    weights, bias = model
    classes = np.append(vocabulary.classes, CLASSES - 1)
    for tokens, starts in _tokens(texts, words):
        ids = vocabulary.look_up(tokens)
        targets = classes[ids]
        rows = _features(ids, targets, starts, len(weights))
        for at in range(0, len(ids), BATCH_TOKENS):
            part, target = rows[:, at:at + BATCH_TOKENS], targets[at:at + BATCH_TOKENS]
            error = -np.exp(_log_softmax(part, weights, bias))
            error[np.arange(len(target)), target] += 1
            # One sum for each class and feature, over all kinds of features.
            cells = part.ravel()
            slope = np.stack([np.bincount(cells, e, len(weights)) for e in np.tile(error.T.astype(float), len(part))])
            slopes += np.einsum("cf,cf->f", slope, slope)
            slope *= STEP / np.sqrt(slopes + 1)
            weights += slope.T
            seen += np.bincount(cells, minlength=len(weights))


def train(docs: DataFrame, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of the class softmax, from the only column of ``docs``.

    Every text is used once: each round takes another part of them, starts all tasks from the
    same weights, and averages what they change, feature by feature, weighted by how often
    each task saw the feature.
    """
    mass = vocabulary.class_tokens + 1
    bias = np.log(mass / mass.sum()).astype(np.float32)
    n_features = max(FEATURES, 1 << int(np.sqrt(vocabulary.tokens)).bit_length())
    weights = np.zeros((n_features, CLASSES), dtype=np.float32)
    (text,) = docs.columns
    for round_no in range(ROUNDS):
        def learn(batches: Iterator[pd.DataFrame], before=weights) -> Iterator[pd.DataFrame]:
            words, now = white_space_words(), before.copy()
            slopes, seen = np.zeros(n_features, dtype=np.float32), np.zeros(n_features)
            for batch in batches:
                _updates(batch.iloc[:, 0], words, vocabulary, (now, bias), slopes, seen)
            if seen.any():
                change = np.column_stack(((now - before) * seen[:, None], seen)).reshape(n_features // SLICE, -1)
                yield pd.DataFrame({"slice": np.arange(len(change)), "change": list(change)})

        part = docs.where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == round_no)
        changes = part.mapInPandas(learn, "slice int, change array<double>")
        total = changes.groupBy("slice").agg(vector_to_array(Summarizer.sum(array_to_vector("change"))).alias("change"))
        weights = weights.copy()
        for row in total.collect():
            change = np.array(row.change).reshape(SLICE, CLASSES + 1)
            weights[row.slice * SLICE:(row.slice + 1) * SLICE] += change[:, :-1] / np.maximum(change[:, -1:], 1)
    return weights, bias


def _score_parts(text: Column, vocabulary: Vocabulary, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """A struct ``PARTS``: what frequent words and classes add to a text's scores, and its rare words."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, bias = model
        words = white_space_words()
        classes = np.append(vocabulary.classes, CLASSES - 1)
        log_counts = np.append(np.log10(vocabulary.counts + 1), 0)
        in_class = np.append(np.log10(vocabulary.counts / vocabulary.class_tokens[vocabulary.classes]), 0)
        for batch in batches:
            out = []
            for tokens, starts in _tokens(batch, words):
                ids = vocabulary.look_up(tokens)
                own = classes[ids]
                rows, chosen = _features(ids, own, starts, len(weights)), np.empty(len(ids))
                for at in range(0, len(ids), BATCH_TOKENS):
                    logs = _log_softmax(rows[:, at:at + BATCH_TOKENS], weights, bias)
                    chosen[at:at + BATCH_TOKENS] = logs[np.arange(len(logs)), own[at:at + BATCH_TOKENS]]
                frequent = ids < len(vocabulary.words)
                ends = np.append(starts[1:], len(ids))
                sums = [np.add.reduceat(x, starts) for x in (frequent.astype(np.int64), log_counts[ids], chosen / np.log(10) + in_class[ids])]
                rare = [tokens[a:b][~frequent[a:b]].view(np.int64) for a, b in zip(starts, ends)]
                out.append(pd.DataFrame({"n_tokens": ends - starts, "n_known": sums[0], "log_counts": sums[1], "log_model": sums[2], "rare": rare}))
            yield pd.concat(out, ignore_index=True) if out else pd.DataFrame({c.split()[0]: [] for c in PARTS.split(", ")})

    return F.pandas_udf(score, PARTS)(text)


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """Scores of all ``docs``, learnt from those where the boolean column ``training`` is true.

    ``docs`` has ``doc_id`` and ``text``. Tokens are the words between ASCII white space, A-Z
    in small letters, and one end per text; a null text has only the end. Returned per row: ``doc_id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability under add-one smoothed word frequencies) and ``score``
    (log10 probability under the model). All words unknown to training count as one outcome in
    both. Without training texts the model gives every token to that outcome.
    """
    folder = new_scratch_dir(docs.sparkSession, "language-model")
    known = F.coalesce(F.col(training), F.lit(False))
    texts = docs.where(known).select("text")
    counts = written(count_tokens(texts), f"{folder}/counts")
    vocabulary, rare_counts = build_vocabulary(counts)
    model = train(texts, vocabulary)
    parts = _score_parts(F.col("text"), vocabulary, model)
    # The row numbers are safe to join on, as they are written down with the rows.
    scored = written(docs.select(F.monotonically_increasing_id().alias("key"), "doc_id", known.alias("training"), parts.alias("parts")).select(
        "key", "doc_id", "training", "parts.*"), f"{folder}/parts")

    v = vocabulary
    share = F.when(F.col("n").isNull(), F.lit(v.discount * v.rare_distinct)).otherwise(F.col("n") - v.discount)
    log_share = F.log10(share / v.rare_tokens) if v.rare_tokens else F.lit(0.0)
    rare = scored.select("key", F.explode("rare").alias("token")).join(rare_counts, "token", "left")
    sums = rare.groupBy("key").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_counts"),
                                   F.sum(log_share).alias("rare_model"))
    base = float(np.log10(v.tokens + v.distinct + 1))
    zero = F.lit(0.0)
    return scored.join(sums, "key", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("rare_counts", zero) - F.col("n_tokens") * base).alias("base_score"),
        (F.col("log_model") + F.coalesce("rare_model", zero)).alias("score"))
