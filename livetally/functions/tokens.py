"""Splitting chat text into words.

The plain tokenizer is pure Spark SQL: lower-case the text, take maximal runs of Unicode
letters or digits, keep words longer than two code points. Emoji, punctuation and white
space (U+3000 included) only separate words; a Chinese run stays whole.

The dictionary tokenizer additionally segments Chinese (Han script) text by forward
longest match against a word list. The runs and their Han / non-Han stretches are still
cut by JVM regular expressions. A word list within the broadcast bound is shipped once
per executor and scanned in an Arrow-batched pandas UDF; a larger one is never collected:
candidate substrings are joined to it (a shuffle join; adaptive execution splits hot
words), the longest match at each position is gathered per message, and the greedy
left-to-right scan runs as an ``aggregate`` higher-order function in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word: a maximal run of Unicode letters or digits (Java regular expression).
WORD_RUN = r"[\p{L}\p{N}]+"
# A run split into maximal Han-script and non-Han stretches.
SCRIPT_STRETCH = r"\p{IsHan}+|\P{IsHan}+"
HAN_START = r"^\p{IsHan}"
# Words must be longer than this many code points.
MIN_EXCLUSIVE_LENGTH = 2
# The largest word list shipped whole to executors; beyond it the join path runs.
MAX_DICTIONARY_BYTES = 64 * 1024 * 1024


def word_runs(text: Column) -> Column:
    """Array of lower-cased letter/digit runs of ``text``; null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_RUN), 0)


def keep_long(words: Column, min_exclusive: int = MIN_EXCLUSIVE_LENGTH) -> Column:
    """Words longer than ``min_exclusive`` code points, in order."""
    return F.filter(words, lambda w: F.char_length(w) > min_exclusive)


def word_array(text: Column, min_exclusive: int = MIN_EXCLUSIVE_LENGTH) -> Column:
    """The kept words of ``text`` in order (empty or null when there are none)."""
    return keep_long(word_runs(text), min_exclusive)


def explode_words(df: DataFrame, text_col: str, *, keep: list[str],
                  min_exclusive: int = MIN_EXCLUSIVE_LENGTH) -> DataFrame:
    """One row per kept word occurrence: ``keep`` columns, ``position`` (0-based), ``word``."""
    return df.select(*keep, F.posexplode(word_array(F.col(text_col), min_exclusive))
                     .alias("position", "word"))


def script_stretches(text: Column) -> Column:
    """Lower-cased runs, each cut into maximal Han and non-Han stretches, flattened."""
    return F.flatten(F.transform(word_runs(text),
                                 lambda r: F.regexp_extract_all(r, F.lit(SCRIPT_STRETCH), 0)))


def dictionary_words(words: DataFrame, col: str = "word") -> DataFrame:
    """Distinct word-list entries after trimming white space; empty entries dropped."""
    w = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return words.select(w.alias("word")).where(F.col("word") != "").distinct()


def longest_match(stretch: str, words: frozenset, max_len: int) -> list[str]:
    """Forward longest-match segmentation of one Han stretch.

    Where dictionary words start, the longest is one token; characters where none
    starts, up to the next match, form one token together.
    """
    out: list[str] = []
    n = len(stretch)
    i = 0
    pending = -1
    while i < n:
        hit = 0
        for length in range(min(max_len, n - i), 0, -1):
            if stretch[i:i + length] in words:
                hit = length
                break
        if hit:
            if pending >= 0:
                out.append(stretch[pending:i])
                pending = -1
            out.append(stretch[i:i + hit])
            i += hit
        else:
            if pending < 0:
                pending = i
            i += 1
    if pending >= 0:
        out.append(stretch[pending:])
    return out


def best_path(stretch: str, words: frozenset, max_len: int) -> list[str]:
    """The best choice of dictionary words that don't overlap in one Han stretch.

    It covers the most characters; if equal, has the fewest words; if equal, the greatest
    product of word lengths (so the most even ones); if still equal, the last word that differs
    ends later, then is longer. Characters between chosen words form one token together.
    """
    # For each prefix: characters covered, words (negative), product, then end and length of the last word.
    best = [(0, 0, 1, 0, 0)]
    for end in range(1, len(stretch) + 1):
        found = best[-1]
        for length in range(1, min(max_len, end) + 1):
            if stretch[end - length:end] in words:
                covered, fewer, product, _, _ = best[end - length]
                found = max(found, (covered + length, fewer - 1, product * length, end, length))
        best.append(found)
    out: list[str] = []
    at = len(stretch)
    while at:
        _, _, _, end, length = best[at]
        if end < at:
            out.append(stretch[end:at])
        if length:
            out.append(stretch[end - length:end])
        at = end - length
    return out[::-1]


def _word_list_stats(words: DataFrame):
    return words.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("word")).alias("bytes"),
                     F.max(F.char_length("word")).alias("longest")).first()


def segment_column(spark: SparkSession, dictionary: DataFrame, col: str = "word",
                   max_bytes: int = MAX_DICTIONARY_BYTES, split: Callable = longest_match):
    """A Column function ``f(text) -> kept tokens`` bound to a broadcast word list.

    ``split`` cuts a Han stretch: ``longest_match`` or ``best_path``. The word list is shipped only after its total size is checked against ``max_bytes``.
    """
    words = dictionary_words(dictionary, col)
    stats = _word_list_stats(words)
    if (stats["bytes"] or 0) > max_bytes:
        raise ValueError(f"word list of {stats['bytes']} bytes exceeds {max_bytes}; use segmented_tokens")
    entries = frozenset(r["word"] for r in words.toLocalIterator())
    shared = spark.sparkContext.broadcast((entries, int(stats["longest"] or 0)))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def segment(stretches: pd.Series, han: pd.Series) -> pd.Series:
        vocab, max_len = shared.value
        out = []
        for parts, flags in zip(stretches, han):
            if parts is None:
                out.append(None)
                continue
            tokens: list[str] = []
            for part, is_han in zip(parts, flags):
                if is_han and max_len:
                    tokens.extend(split(part, vocab, max_len))
                else:
                    tokens.append(part)
            out.append(tokens)
        return pd.Series(out)

    def apply(text: Column) -> Column:
        parts = script_stretches(text)
        flags = F.transform(parts, lambda p: p.rlike(HAN_START))
        return keep_long(segment(parts, flags))

    return apply


def _greedy_scan(part: Column, sidx: Column, matches: Column) -> Column:
    """Forward longest-match tokens of one Han stretch from its match map.

    ``matches`` maps "stretch:position" (1-based) to the longest word length there.
    """
    n = F.char_length(part)
    init = F.struct(F.lit(1).alias("pos"), F.lit(0).alias("pend"),
                    F.array().cast("array<string>").alias("toks"))

    def step(acc, i):
        hit = F.try_element_at(matches, F.concat(sidx.cast("string"), F.lit(":"), i.cast("string")))
        pending = F.when(acc["pend"] > 0, F.array(part.substr(acc["pend"], i - acc["pend"]))) \
            .otherwise(F.array().cast("array<string>"))
        on_hit = F.struct((i + hit).alias("pos"), F.lit(0).alias("pend"),
                          F.concat(acc["toks"], pending, F.array(part.substr(i, hit))).alias("toks"))
        on_miss = F.struct((i + 1).alias("pos"), F.when(acc["pend"] > 0, acc["pend"]).otherwise(i).alias("pend"),
                           acc["toks"].alias("toks"))
        return F.when(i < acc["pos"], acc).when(hit.isNotNull(), on_hit).otherwise(on_miss)

    def finish(acc):
        tail = F.when(acc["pend"] > 0, F.array(part.substr(acc["pend"], n - acc["pend"] + 1))) \
            .otherwise(F.array().cast("array<string>"))
        return F.concat(acc["toks"], tail)

    return F.aggregate(F.sequence(F.lit(1), n), init, step, finish)


def segmented_tokens(msgs: DataFrame, dictionary: DataFrame, text_col: str, keys: list[str], *,
                     col: str = "word", max_bytes: int = MAX_DICTIONARY_BYTES) -> DataFrame:
    """Kept tokens of every message: ``keys`` plus ``tokens`` (array, in text order).

    Uses the broadcast word list when it is within ``max_bytes``; otherwise segments
    with joins only, so the word list may be as large as the cluster allows.
    """
    words = dictionary_words(dictionary, col)
    stats = _word_list_stats(words)
    if (stats["bytes"] or 0) <= max_bytes:
        seg = segment_column(msgs.sparkSession, dictionary, col, max_bytes)
        return msgs.select(*keys, seg(F.col(text_col)).alias("tokens"))
    longest = int(stats["longest"] or 1)
    parts = msgs.select(*keys, script_stretches(F.col(text_col)).alias("parts"))
    han = (parts.select(*keys, F.posexplode("parts").alias("sidx", "part"))
           .where(F.col("part").rlike(HAN_START)))
    starts = han.select(*keys, "sidx", "part", F.explode(F.sequence(F.lit(1), F.char_length("part"))).alias("i"))
    span = F.least(F.lit(longest), F.char_length("part") - F.col("i") + 1)
    cands = starts.select(*keys, "sidx", "i", F.explode(F.sequence(F.lit(1), span)).alias("l"), "part") \
        .select(*keys, "sidx", "i", "l", F.col("part").substr(F.col("i"), F.col("l")).alias("piece"))
    hits = (cands.join(words, cands.piece == words.word)
            .groupBy(*keys, "sidx", "i").agg(F.max("l").alias("l")))
    per_msg = hits.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat(F.col("sidx").cast("string"), F.lit(":"), F.col("i").cast("string")), F.col("l")))).alias("m"))
    joined = parts.join(per_msg, keys, "left")
    tokens = F.flatten(F.transform("parts", lambda p, idx: F.when(
        p.rlike(HAN_START), _greedy_scan(p, idx, F.col("m"))).otherwise(F.array(p))))
    return joined.select(*keys, keep_long(tokens).alias("tokens"))
