"""The corpus operators applied to the stored tables, each over all of its rows.

Each function takes a session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.llm import (decontamination, filter_audit, language, language_model, line_dedup, mixing, near_duplicates,
                           packing, page_text, quality_rules, surrogates, weak_labels)
from livetally.llm.rows import packed, read, small_enough, written
from livetally.session import new_scratch_dir


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three of four folds of the labelled ones."""
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    known = language.learn_dictionaries(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.detect_language(F.col("text"), known).alias("found")).select(
        "doc_id", "held_out", "found.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near duplicates it belongs to."""
    found = near_duplicates.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_line_drops(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as recurring ones, and a digest of the text it keeps."""
    marked = line_dedup.with_drops(read(spark, folder, "documents"))
    kept = line_dedup.kept_text(F.col("row.text"), F.col("drops"))
    return marked.select("row.doc_id", F.size(line_dedup.text_lines(F.col("row.text"))).cast("long").alias("n_lines"),
                         line_dedup.count_drops(F.col("drops")).alias("n_dropped"), F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def document_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The training mix of all documents: which are read, in which pass and where in it."""
    mix = mixing.mixed(read(spark, folder, "documents"))
    return mix.select("row.doc_id", "row.source", "n_tokens", "weight", "pass", "place")


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the share of its words that lie in benchmark passages."""
    docs = read(spark, folder, "documents")
    hits = written(decontamination.benchmark_hits(docs, read(spark, folder, "benchmark")), new_scratch_dir(spark, "benchmark-hits"))
    n_words, n_hit = decontamination.word_count(F.col("row.text")), F.coalesce("n_hit", F.lit(0).cast("long"))
    counted = packed(docs).select("key", "row.doc_id", n_words.alias("n_words")).join(small_enough(hits), "key", "left")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                          F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                          decontamination.contaminated(n_hit, F.col("n_words")).alias("contaminated"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept; good, non-toxic labelled documents are the trusted ones."""
    docs = read(spark, folder, "documents")
    trusted = read(spark, folder, "labels").where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("of")).distinct()
    labelled = docs.select("doc_id", "text").join(small_enough(trusted), F.col("doc_id") == F.col("of"), "left")
    ratio = quality_rules.learn_ratio(labelled.withColumn("trusted", F.col("of").isNotNull()), "trusted")
    found = docs.select("doc_id", quality_rules.measures(F.col("text"), ratio).alias("m")).select("doc_id", "m.*")
    failed = quality_rules.fails_rules(F.col("n_words"), F.col("n_repeat_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                        (~failed & (F.col("ratio") >= quality_rules.MIN_RATIO)).alias("kept"), "ratio")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learnt from six of seven folds."""
    docs = read(spark, folder, "documents")
    learnt = F.coalesce(fold("doc_id", 7) != 2, F.lit(True))
    scores = language_model.score_texts(docs.select("doc_id", "text", learnt.alias("learnt")), "learnt")
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by a scorer that learns from heuristic labellers alone."""
    docs = read(spark, folder, "documents")
    score = weak_labels.quality(F.col("text"), weak_labels.learn_quality(docs))
    return docs.select("doc_id", score.alias("score")).select("doc_id", (F.col("score") >= weak_labels.MIN_QUALITY).alias("kept"), "score")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    texts = page_text.extract_text(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced; the setting ``spark.livetally.surrogateKey`` is the secret."""
    secret = spark.conf.get("spark.livetally.surrogateKey", "livetally")
    replaced = surrogates.replace_entities(read(spark, folder, "documents"), secret.encode())
    return replaced.select("row.doc_id", "text", "n_replaced")


def document_filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, for every order of applying them."""
    return filter_audit.audit_filters(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences; ``TOKENIZER_DIR`` holds the vocabulary."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(read(spark, folder, "documents"), ranks)
    # The digest is taken before the join, so that no token ids are shuffled.
    digests = pieces.select("item", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return digests.join(packing.place_pieces(pieces), "item").drop("item")
