"""Messages that flood a room, kept apart from the rest of the chat.

A message floods if its words stood in the same room several times just before, from any
account. Floods then can't decide the word boards, and can still be looked into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from livetally.functions.tokens import word_array
from livetally.plans import chat
from livetally.schemas import FLOOD_MARKED

FLOOD_SECONDS = 60
FLOOD_REPEATS = 3


def mark_floods(log: DataFrame, seconds: int = FLOOD_SECONDS, repeats: int = FLOOD_REPEATS) -> DataFrame:
    """Every decodable message with ``repeats``, the same words in its room less than ``seconds`` earlier.

    ``flood`` is true from ``repeats`` of them on. Messages without words repeat nothing.
    Repeats are counted inside spans of ``seconds``, where each message also shows, without its
    content, in the span after its own. So a text that is sent all day is shared by many tasks.
    """
    width = seconds * 1_000_000
    words = word_array(F.col("content"))
    alone = F.concat_ws(":", "partition", "offset")
    messages = chat.chat_messages(log, "partition", "offset", "timestamp", "rid", "content").select(
        "*", F.when(F.size(words) > 0, F.md5(F.concat_ws(" ", words).cast("binary"))).otherwise(alone).alias("words"),
        F.unix_micros("timestamp").alias("at"))
    shown = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    spans = messages.select("*", shown).withColumn("content", F.when(F.col("later") == 0, F.col("content"))) \
        .withColumn("span", F.floor(F.col("at") / width) + F.col("later"))
    same = Window.partitionBy("rid", "words", "span")
    earlier = F.count("*").over(same.orderBy("at").rangeBetween(1 - width, -1))
    at_once = F.row_number().over(Window.partitionBy("rid", "words", "span", "at").orderBy("partition", "offset")) - 1
    counted = spans.withColumn("repeats", earlier + at_once).where("later = 0")
    return counted.select("partition", "offset", "timestamp", "rid", "content", "repeats", (F.col("repeats") >= repeats).alias("flood"))


def separate_floods(log: DataFrame, path: str, seconds: int = FLOOD_SECONDS, repeats: int = FLOOD_REPEATS) -> None:
    """Write two tables in one pass: ``<path>/flood=true`` for flooding messages, ``<path>/flood=false`` for all others."""
    mark_floods(log, seconds, repeats).write.partitionBy("flood").parquet(path)


def read_messages(spark: SparkSession, path: str, *flood: bool) -> DataFrame:
    """The flooding messages (``True``), the clean ones (``False``), or both, as ``separate_floods`` wrote them."""
    return spark.read.schema(FLOOD_MARKED).parquet(path).where(F.col("flood").isin(*flood))


CHAT_FLOOD_SQL = f"""WITH m AS ({chat.CHAT_DECODE_SQL}), w AS ({chat.CHAT_TOKENS_SQL}),
texts AS (SELECT "partition", "offset", string_agg(word, ' ' ORDER BY position) AS words FROM w GROUP BY ALL),
messages AS (SELECT m."partition", m."offset", m."timestamp", rid, content, words, epoch_us(m."timestamp") AS us
             FROM m LEFT JOIN texts t ON t."partition" = m."partition" AND t."offset" = m."offset"),
counted AS (
  SELECT a."partition", a."offset", count(*) AS repeats FROM messages a JOIN messages b ON a.rid = b.rid AND a.words = b.words
  WHERE b.us > a.us - {FLOOD_SECONDS * 1_000_000} AND (b.us, b."partition", b."offset") < (a.us, a."partition", a."offset") GROUP BY ALL)
SELECT m."partition", m."offset", "timestamp", rid, content, coalesce(repeats, 0) AS repeats, coalesce(repeats, 0) >= {FLOOD_REPEATS} AS flood
FROM messages m LEFT JOIN counted c ON c."partition" = m."partition" AND c."offset" = m."offset\""""
