"""Language identification by compression.

For every language a zstandard dictionary is filled with raw text of that language. A text
belongs to the language whose dictionary lets it compress best. The text is encoded in
blocks, each with the dictionary alone, so that all of a long text counts and not only its
start. Only letters are compared: case, digits and punctuation say little about a language.
When two languages come out nearly alike the text is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled excerpts kept per language, and their length in characters. Together they bound
# the training sample and each dictionary to 192 x 640 characters.
EXCERPTS = 192
EXCERPT_CHARS = 640
BLOCK_BYTES = 4096
LEVEL = 5
# A lead smaller than this share of the second-best size is no decision.
MIN_MARGIN = 0.004

UNDETERMINED = "und"
RESULT = "lang_pred string, score double, rejected boolean"

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """One raw-content dictionary per language from a bounded sample of ``labelled``.

    Each text offers one excerpt, from a place that its hash picks; of all excerpts with the
    same hash remainder and language the one with the smallest hash stays. Rows without
    text or language are left out. Grows with the number of languages only. The languages
    stand in the order of how many texts they have, the most frequent first.
    """
    h = F.xxhash64(F.col(text))
    start = F.pmod(F.shiftright(h, 16), F.greatest(F.length(text) - EXCERPT_CHARS, F.lit(1))) + 1
    offers = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.pmod(h, F.lit(EXCERPTS)).alias("slot"),
        F.struct(h.alias("h"), F.col(text).substr(start.cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt")).alias("offer"))
    kept = offers.groupBy("lang", "slot").agg(F.min("offer").alias("offer"), F.count("*").alias("n"))
    texts: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for row in kept.select("lang", "n", "offer.excerpt").orderBy("lang", "slot").collect():
        texts.setdefault(row.lang, []).append(row.excerpt)
        sizes[row.lang] = sizes.get(row.lang, 0) + row.n
    return {k: letters(" ".join(texts[k])) for k in sorted(texts, key=lambda k: (-sizes[k], k))}


def letters(text: str) -> bytes:
    """``text`` in small letters, with one space for each run of ASCII characters that aren't letters."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def detect_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """A struct ``RESULT`` for each text.

    ``lang_pred`` is a key of ``dictionaries``, or ``und`` if the text is null or has no
    letter or there are no dictionaries. ``score`` is the lead over the second-best language,
    from 0 (none) to 1. ``rejected`` is true for ``und`` and where the best size is within
    ``min_margin`` of the second. Texts so short that one byte is more than that margin
    aren't rejected for it. Ties go to the language that stands first in ``dictionaries``.
    """
    names = list(dictionaries)

    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coders = [zstd.ZstdCompressor(level=LEVEL, dict_data=_ready(dictionaries[n]), write_content_size=False,
                                      write_checksum=False, write_dict_id=False) for n in names]
        for batch in batches:
            yield pd.DataFrame([_decide(t, names, coders, min_margin) for t in batch],
                               columns=["lang_pred", "score", "rejected"])

    return F.pandas_udf(detect, RESULT)(text)


def _ready(content: bytes) -> zstd.ZstdCompressionDict:
    out = zstd.ZstdCompressionDict(content, dict_type=zstd.DICT_TYPE_RAWCONTENT)
    out.precompute_compress(level=LEVEL)
    return out


def _decide(text: str | None, names: list[str], coders: list, min_margin: float) -> tuple[str, float, bool]:
    if not text or not names or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, True
    data = letters(text)
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for c in coders]
    best = min(range(len(names)), key=sizes.__getitem__)
    if len(names) == 1:
        return names[0], 1.0, False
    second = min(s for i, s in enumerate(sizes) if i != best)
    return names[best], 1 - sizes[best] / second, max(1, second - sizes[best]) < min_margin * second
