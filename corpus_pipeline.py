"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the stored tables. ``run`` writes what each stage returns to the shared scratch folder and
reads it back, so a lost executor costs one stage at most.

Documents whose text is null, empty or without letters have no language and go in the first
stage. Repeated rows are near duplicates, so one of them stays. No documents give an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.llm import decontamination, language, line_dedup, mixing, near_duplicates
from livetally.llm.rows import packed, read, written
from livetally.session import new_scratch_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told; the dictionaries come from the labelled ones."""
    known = language.learn_dictionaries(docs)
    found = language.detect_language(F.col("row.text"), known)
    return packed(docs).select("row", found.alias("found")).where("not found.rejected").select("row.*")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out lines that stand in ten or more documents."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to a twentieth or more."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as training reads them: one row per reading, with its ``pass`` and ``place``.

    If documents have columns of these names, the new ones get an underscore at the end.
    """
    added = {name: name + "_" * (name in docs.columns) for name in ("pass", "place")}
    return mixing.mixed(docs).select("row.*", *[F.col(name).alias(new) for name, new in added.items()])


STAGES = [
    ("language", keep_known_languages),
    ("recurring lines", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), new_scratch_dir(spark, name.replace(" ", "-")))
    return docs
