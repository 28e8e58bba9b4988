"""Gift events: decoding, naming from the dictionary, and the three gift boards.

A gift event has no quantity: each decodable gift record counts as one. Gifts are
named from the dictionary by id and grouped by name, so ids sharing a name merge and
all unknown ids merge into one default name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.functions.decode import GIFT_SPEC, decode_json
from livetally.operators.counts import count_by
from livetally.operators.joins import bounded_broadcast
from livetally.operators.ranking import top_n_per_group
from livetally.plans.chat import payload_sql
from livetally.schemas import GIFT_TOPIC
from livetally.sources.log import distinct_records, key_text, on_topics, value_text

UNKNOWN_GIFT = "未知"  # the name given to gift ids missing from the dictionary ("unknown")
DICTIONARY_KEY = "gift_info"  # cache key under which the dictionary object is stored
SENDERS_PER_GIFT = 20
GIFT_COLUMNS = ["partition", "offset", "timestamp", "room_key", *GIFT_SPEC]


def gift_records(log: DataFrame) -> DataFrame:
    """Gift records of the log, copies included."""
    return on_topics(log, GIFT_TOPIC)


def decode_gifts(records: DataFrame, *, allow_unknown: bool = False) -> DataFrame:
    """Decoded gift columns plus ``decoded`` and ``value`` text, per record row."""
    df = records.select("partition", "offset", "timestamp",
                        key_text("key").alias("room_key"), value_text("value").alias("value"))
    return decode_json(df, "value", GIFT_SPEC, allow_unknown=allow_unknown)


def gift_decode(log: DataFrame, *, allow_unknown: bool = False) -> DataFrame:
    """Typed gift events, each record once (giftName is the payload's own name)."""
    decoded = decode_gifts(gift_records(log), allow_unknown=allow_unknown).where("decoded")
    return distinct_records(decoded, *GIFT_COLUMNS)


def gift_decode_rejects(log: DataFrame, *, allow_unknown: bool = False) -> DataFrame:
    """Gift records that fail decoding, each once: partition, offset, timestamp, value text."""
    decoded = decode_gifts(gift_records(log), allow_unknown=allow_unknown).where(~F.col("decoded"))
    return distinct_records(decoded, "partition", "offset", "timestamp", "value")


def gift_dictionary_load(stored: DataFrame, cache_key: str = DICTIONARY_KEY) -> DataFrame:
    """The id-to-name dictionary as rows: gid (member name, untrimmed), gift_name.

    The stored row under ``cache_key`` with the newest ``saved_at`` holds one JSON object;
    a repeated member keeps its last value, and a non-string value its JSON text. A
    missing row, an invalid payload or an empty object gives no rows.
    """
    latest = (stored.where(F.col("redis_key") == cache_key)
              .agg(F.max_by("payload", "saved_at").alias("payload")))
    members = latest.select(F.posexplode(F.from_json("payload", "map<string,string>"))
                            .alias("pos", "gid", "gift_name"))
    return (members.groupBy("gid")
            .agg(F.max_by("gift_name", "pos").alias("gift_name")))


def name_gifts(events: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``gift_name``: the dictionary name for the decimal text of ``gid``, else the default.

    The payload's own name is never used. The dictionary side is broadcast only after its
    size is checked; it works on streaming events too (a stream-static left join).
    """
    names = bounded_broadcast(dictionary.select(F.col("gid").alias("dict_gid"), "gift_name"))
    joined = events.join(names, F.col("gid").cast("string") == F.col("dict_gid"), "left")
    return joined.withColumn("gift_name", F.coalesce(F.col("gift_name"), F.lit(UNKNOWN_GIFT)))\
        .drop("dict_gid")


def named_gift_events(log: DataFrame, dictionary: DataFrame, *columns: str) -> DataFrame:
    """Decodable gift events, each record once, named from the dictionary.

    Only the decoded columns needed downstream pass the dedup shuffle; naming follows it.
    """
    cols = list(columns)
    needed = list(dict.fromkeys(["partition", "offset", "gid", *[c for c in cols if c != "gift_name"]]))
    decoded = decode_gifts(gift_records(log)).where("decoded")
    return name_gifts(distinct_records(decoded, *needed), dictionary).select(*cols)


def gift_enrich(log: DataFrame, stored_dictionary: DataFrame) -> DataFrame:
    """Every gift event with its dictionary name."""
    return named_gift_events(log, gift_dictionary_load(stored_dictionary),
                             "partition", "offset", "timestamp", "uid", "gid", "nickName",
                             "gift_name", "rid", "giftType", "time")


def room_gift_counts(log: DataFrame, stored_dictionary: DataFrame) -> DataFrame:
    """Gift events per room (payload rid) and gift name: rid, gift_name, n."""
    events = named_gift_events(log, gift_dictionary_load(stored_dictionary), "rid", "gift_name")
    return count_by(events, ["rid", "gift_name"])


def nest_room_gifts(counts: DataFrame) -> DataFrame:
    """Nest flat (rid, gift_name, n) rows per room, by number desc then name asc.

    One row per room; a room's list is bounded by the number of distinct gift names.
    """
    entry = F.struct((-F.col("n")).alias("neg"), F.col("gift_name").alias("name"), F.col("n"))
    ordered = F.array_sort(F.collect_list(entry))
    gifts = F.transform(ordered, lambda e: F.struct(e["name"].alias("giftName"), e["n"].alias("number")))
    return counts.groupBy("rid").agg(gifts.alias("gifts"))


def gifts_by_room(log: DataFrame, stored_dictionary: DataFrame) -> DataFrame:
    """Every gift name received in every room, nested: rid, gifts[giftName, number]."""
    return nest_room_gifts(room_gift_counts(log, stored_dictionary))


def sender_gift_counts(log: DataFrame, stored_dictionary: DataFrame) -> DataFrame:
    """Gift events per gift name and sender nickname: gift_name, sender, n."""
    events = named_gift_events(log, gift_dictionary_load(stored_dictionary), "gift_name", "nickName")
    return count_by(events.withColumnRenamed("nickName", "sender"), ["gift_name", "sender"])


def top_senders_by_gift(log: DataFrame, stored_dictionary: DataFrame,
                        n: int = SENDERS_PER_GIFT) -> DataFrame:
    """The n senders of each gift name with most events: gift_name, rank, sender, n."""
    return top_n_per_group(sender_gift_counts(log, stored_dictionary), "gift_name", "sender", "n", n)


def gift_totals(log: DataFrame, stored_dictionary: DataFrame) -> DataFrame:
    """Total events of every gift name: gift_name, n."""
    events = named_gift_events(log, gift_dictionary_load(stored_dictionary), "gift_name")
    return count_by(events, ["gift_name"])


# --- Reference SQL (DuckDB) -------------------------------------------------------------

GIFT_EVENTS_CTE = payload_sql(GIFT_TOPIC, GIFT_SPEC, "gift")

GIFT_DICTIONARY_CTE = f"""dict_row AS (
  SELECT payload FROM gift_dictionary WHERE redis_key = '{DICTIONARY_KEY}' ORDER BY saved_at DESC LIMIT 1
), dict_keys AS (
  SELECT DISTINCT unnest(json_keys(payload)) AS gid, payload FROM dict_row WHERE json_valid(payload)
), dict AS (
  SELECT gid, json_extract_string(payload, '$."' || gid || '"') AS gift_name FROM dict_keys
)"""

_NAMED_CTE = f"""{GIFT_EVENTS_CTE}, {GIFT_DICTIONARY_CTE}, named AS (
  SELECT g.*, COALESCE(d.gift_name, '{UNKNOWN_GIFT}') AS gift_name
  FROM gift g LEFT JOIN dict d ON CAST(g.gid AS VARCHAR) = d.gid WHERE g.ok
)"""

GIFT_DECODE_SQL = f"""WITH {GIFT_EVENTS_CTE}
SELECT "partition", "offset", "timestamp", room_key, uid, gid, "nickName", "giftName", rid, bid, sid, "time", "giftType"
FROM gift WHERE ok"""

GIFT_DECODE_REJECTS_SQL = f"""WITH {GIFT_EVENTS_CTE}
SELECT "partition", "offset", "timestamp", value_text AS value FROM gift WHERE NOT ok"""

GIFT_DICTIONARY_LOAD_SQL = f"""WITH {GIFT_DICTIONARY_CTE}
SELECT gid, gift_name FROM dict"""

GIFT_ENRICH_SQL = f"""WITH {_NAMED_CTE}
SELECT "partition", "offset", "timestamp", uid, gid, "nickName", gift_name, rid, "giftType", "time" FROM named"""

ROOM_GIFT_COUNTS_SQL = f"""WITH {_NAMED_CTE}
SELECT rid, gift_name, COUNT(*) AS n FROM named GROUP BY rid, gift_name"""

GIFTS_BY_ROOM_SQL = f"""WITH {_NAMED_CTE}, counts AS (SELECT rid, gift_name, COUNT(*) AS n FROM named GROUP BY rid, gift_name)
SELECT rid, list({{'giftName': gift_name, 'number': n}} ORDER BY n DESC, gift_name ASC) AS gifts
FROM counts GROUP BY rid"""

SENDER_GIFT_COUNTS_SQL = f"""WITH {_NAMED_CTE}
SELECT gift_name, "nickName" AS sender, COUNT(*) AS n FROM named GROUP BY gift_name, "nickName\""""

TOP_SENDERS_BY_GIFT_SQL = f"""WITH {_NAMED_CTE}, counts AS (
  SELECT gift_name, "nickName" AS sender, COUNT(*) AS n FROM named GROUP BY gift_name, "nickName"
)
SELECT gift_name, CAST(row_number() OVER (PARTITION BY gift_name ORDER BY n DESC, sender ASC NULLS LAST) AS INTEGER) AS rank,
       sender, n
FROM counts QUALIFY rank <= {SENDERS_PER_GIFT}"""

GIFT_TOTALS_SQL = f"""WITH {_NAMED_CTE}
SELECT gift_name, COUNT(*) AS n FROM named GROUP BY gift_name"""
