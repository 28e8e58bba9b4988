"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits. Bit i is set if it is set in over half of the hashes of the
document's shingles. Documents whose fingerprints differ in at most ``max_bits`` bits are
linked, and linked documents form groups.

Candidates come from an index instead of comparisons of all pairs. The small Hamming ball of
each fingerprint (no bit or one bit flipped) is enumerated, and the fingerprint is filed under
each of its 65 values. Two fingerprints at most two bits apart share at least one value. The
segment that is enumerated is the whole fingerprint: an index by shorter segments would file
all variants of a much-copied text under one value, while here an entry holds 65 different
fingerprints at most. The members of an entry are linked to one of them after their complete
distance has been verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livetally.llm.components import connected_components
from livetally.llm.rows import packed, row_key, written
from livetally.session import new_scratch_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIECE_BYTES = 1 << 20

# Bit j of every byte value, to count bits through a histogram of bytes.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each text as a long. A text without words, or null, gets 0.

    Words are runs of anything but ASCII white space, A-Z in small letters. A text with
    fewer words than a shingle is one shingle.
    """
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([_simhash(t, shingle_words) for t in batch], dtype="int64")

    return F.pandas_udf(simhash, "long")(text)


def _simhash(text: str | None, n: int) -> int:
    counts, total, words = np.zeros((8, 8), dtype=np.int64), 0, []
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for piece in _pieces((text or "").encode().lower()):
        words = words[-(n - 1):] * (n > 1) + piece.split() if total else words + piece.split()
        if len(words) >= n:
            hashes = np.array([digest(join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(n)))], dtype="<u8")
            counts += _bit_counts(hashes)
            total += len(hashes)
    if not total and words:
        counts, total = _bit_counts(np.array([digest(join(words), HASH_SEED)], dtype="<u8")), 1
    return int(np.packbits((2 * counts > total).ravel(), bitorder="little").view("<i8")[0]) if total else 0


def _pieces(data: bytes) -> Iterator[bytes]:
    """``data`` cut between words, so that a very long text needs little memory at a time."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        cut = at + PIECE_BYTES
        while cut < len(data) and not data[cut:cut + 1].isspace():
            cut += 1
        yield data[at:cut]
        at = cut
    yield data[at:]


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit: by byte, then by bit of the byte."""
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    return np.stack([np.bincount(by_byte[:, i], minlength=256) @ _BITS for i in range(8)])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_bits`` (0 to 2) apart.

    ``fingerprints`` has different longs in its only column. Not every pair is returned, but
    every pair within the distance is connected through links, each of them within it.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return fingerprints.select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b")).limit(0)
    flips = [0, *((1 << bit) - (1 << 64) * (bit == 63) for bit in range(64))]
    (name,) = fingerprints.columns
    filed = fingerprints.select(F.col(name).alias("a"), F.explode(F.lit(flips).cast("array<long>")).alias("flip")).select(
        "a", F.col("a").bitwiseXOR(F.col("flip")).alias("value"))
    entry = Window.partitionBy("value")
    # With two bits, all members of an entry are close enough; with one, only its centre is close to all.
    hub = F.min("a") if max_bits == 2 else F.min(F.when(F.col("a") == F.col("value"), F.col("a")))
    met = filed.withColumn("b", hub.over(entry)).where("a <> b")
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``component_id``, ``key`` and ``root`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the document's group, itself included, and
    null if no member has an id. ``root`` is the group's smallest fingerprint and ``key`` that
    of ``rows.row_key``. Documents without words form one group. Columns other than
    ``doc_id`` and ``text`` aren't read.
    """
    folder = new_scratch_dir(docs.sparkSession, "near-duplicates")
    marked = written(docs.select(row_key().alias("key"), "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                     f"{folder}/fingerprints")
    links = fingerprint_links(marked.select("fingerprint").distinct(), max_bits)
    roots = connected_components(links, folder)
    grouped = marked.join(roots, marked.fingerprint == roots.node, "left").withColumn("root", F.coalesce("root", "fingerprint"))
    # written down, so that the join deals both sides anew and can split a very large group
    first = written(grouped.groupBy("root").agg(F.min("doc_id").alias("component_id")), f"{folder}/first")
    return grouped.join(first, "root").select("doc_id", "fingerprint", "component_id", "key", "root")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Columns stay as they are. Of repeated rows one stays, and one of a group without ids.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    return packed(docs).join(first.select("first.key"), "key").dropDuplicates(["key"]).select("row.*")
