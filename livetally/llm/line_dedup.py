"""Removal of lines that recur across documents, with built-in functions only.

A line is compared by its key: white space stripped at both ends, A-Z in small letters. The
keys' hashes are range-partitioned and sorted by hash, document and position. Each task
reduces a run of equal hashes to one row with its documents and first occurrence, so a line
that stands in a third of all documents spans several tasks and none has to hold it. What
comes back for a document is a bitmap of the lines to drop, in words of 64 lines; the text
itself is only read again when the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.rows import packed, row_key, small_enough, written
from livetally.session import new_scratch_dir

MIN_DOCS = 10
WHITE_SPACE = "\t\n\v\f\r "
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_lines(text: Column) -> Column:
    """The lines of a text, cut at each line feed. A null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column) -> Column:
    """One hash for each line's key; null where the key is empty."""
    keys = F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower()), "\n", -1)
    stripped = F.transform(keys, lambda x: F.btrim(x, F.lit(WHITE_SPACE)))
    return F.transform(stripped, lambda x: F.when(x != "", F.xxhash64(x)))


def _marked_lines(lines: Column) -> Column:
    """The line hashes with their places, sorted, and whether each is the document's first such line."""
    placed = F.sort_array(F.filter(F.transform(lines, lambda x, at: F.struct(x.alias("line"), at.alias("at"))), lambda x: x["line"].isNotNull()))

    def mark(sorted_lines: Column) -> Column:
        return F.transform(sorted_lines, lambda x, i: F.struct(
            x["line"].alias("line"), x["at"].alias("at"), ((i == 0) | (F.get(sorted_lines, i - 1)["line"] != x["line"])).alias("first")))

    # Handed over as an element, the sorted array is computed once and not for each of its lines.
    return F.transform(F.array(placed), mark)[0]


def repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """``key`` (see ``rows.row_key``) and ``drops`` for each document that loses lines.

    A line is dropped if its key stands in at least ``min_docs`` rows of ``docs``. With
    ``keep_first`` its first occurrence stays: the one in the document with the smallest key
    and there the topmost. ``drops`` maps i to a long whose bit j is set if line 64 * i + j
    goes. Empty lines never go. Repeated rows count one by one and share their bitmap.
    """
    folder = new_scratch_dir(docs.sparkSession, "lines")
    hashed = written(docs.select(row_key().alias("key"), _marked_lines(line_hashes(F.col("text"))).alias("lines")), f"{folder}/hashes")
    runs = written(hashed.select("key", F.inline("lines")).repartitionByRange("line", "key", "at").sortWithinPartitions("line", "key", "at"),
                   f"{folder}/sorted")
    # Equal lines lie side by side, so a task passes on one row for each; parts of a run from several tasks are merged.
    found = runs.groupBy("line").agg(F.count_if("first").alias("docs"), F.min(F.struct("key", "at")).alias("kept"))
    common = written(found.where(F.col("docs") >= min_docs).select("line", "kept"), f"{folder}/common")
    drops = runs.join(small_enough(common), "line")
    if keep_first:
        drops = drops.where(F.struct("key", "at") != F.col("kept"))
    bit = F.expr("shiftleft(1L, at % 64)")
    words = drops.groupBy("key", F.floor(F.col("at") / 64).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("drops"))


def kept_text(text: Column, drops: Column) -> Column:
    """``text`` without the lines that ``drops`` marks; the rest joined by line feeds."""
    def stays(_, at):
        bits = F.coalesce(F.element_at(drops, F.floor(at / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(bits, at % 64) == 0
    return F.when(drops.isNull(), F.coalesce(text, F.lit(""))).otherwise(
        F.array_join(F.filter(text_lines(text), stays), "\n"))


def count_drops(drops: Column) -> Column:
    """How many lines a bitmap drops; 0 for null."""
    return F.coalesce(F.aggregate(F.map_values(drops), F.lit(0).cast("long"), lambda n, x: n + F.bit_count(x)), F.lit(0).cast("long"))


def with_drops(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """Columns ``row`` (the whole row of ``docs``) and ``drops``, null if the document keeps all lines."""
    bitmaps = written(repeated_lines(docs, min_docs, keep_first), new_scratch_dir(docs.sparkSession, "line-bitmaps"))
    # Many documents lose a line, so the bitmaps grow with them and are never sent whole.
    return packed(docs).join(bitmaps.hint("shuffle_hash"), "key", "left").select("row", "drops")


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, keep_first: bool = False) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``n_chars``, if there, counted anew.

    Every row stays, even one that loses all its lines; a null text becomes empty.
    """
    marked = with_drops(docs, min_docs, keep_first)
    text = kept_text(F.col("row.text"), F.col("drops"))
    out = marked.select("row", text.alias("kept"))
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return out.select(*[(changed.get(c) if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
