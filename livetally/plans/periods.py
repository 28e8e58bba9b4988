"""Top words of any span of days, from one small stored summary per day.

A summary is a frequent-items sketch: its size has a limit however busy the day, and summaries
of several days merge into one. The log is read once, when a day is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.operators.ranking import top_n_per_group
from livetally.plans import chat
from livetally.streaming.sinks import write_partitions

# Words a summary keeps track of. Counts are off by at most 3.5 / SUMMARY_WORDS of all words.
SUMMARY_WORDS = 1 << 16
SPAN_DAYS = 7


def load_word_days(log: DataFrame, path: str) -> None:
    """Summarise each UTC day of ``log`` that has words; days stored before are replaced, others stay."""
    words = chat.word_items(log).select(F.to_date("timestamp").alias("day"), "word")
    summary = F.expr(f"approx_top_k_accumulate(word, {SUMMARY_WORDS})")
    write_partitions(words.groupBy("day").agg(summary.alias("summary")), path, "day")


def read_word_days(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries: day, summary."""
    return spark.read.parquet(path).select(F.col("day").cast("date").alias("day"), "summary")


def period_boards(days: DataFrame, span_days: int = SPAN_DAYS, k: int = chat.BOARD_SIZE) -> DataFrame:
    """For every stored day, the top ``k`` words of the ``span_days`` days ending with it: day, rank, word, n.

    Words too rare for the summary to tell apart are left out, which only shows if no word of
    the span stands out.
    """
    ends = F.explode(F.sequence("day", F.date_add("day", span_days - 1)))
    spans = days.select(ends.alias("end"), "summary").join(days.select(F.col("day").alias("end")), "end", "left_semi")
    merged = spans.groupBy("end").agg(F.expr("approx_top_k_combine(summary)").alias("summary"))
    words = merged.select(F.col("end").alias("day"), F.inline(F.expr(f"approx_top_k_estimate(summary, {SUMMARY_WORDS})")))
    return top_n_per_group(words.select("day", F.col("item").alias("word"), F.col("count").alias("n")), "day", "word", "n", k)
