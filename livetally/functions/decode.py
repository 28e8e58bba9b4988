"""Strict decoding of JSON payloads into typed columns, with built-in expressions only.

A payload is kept only if, after white space, it starts with one JSON object (text after
the object is ignored) whose member names are all known fields, unless unknown fields
are allowed. Field kinds:

* ``int``: a JSON integer, or a string holding one, within 32 bits. Absent or null is 0;
  decimals or other text reject the payload.
* ``millis``: 64-bit epoch milliseconds as a JSON integer or a string holding one, read as
  a timestamp. Absent or null is null.
* ``date``: epoch milliseconds, or ISO-8601 text with a zone offset. Absent or null is null.
* ``text``: strings as is; numbers and booleans as their JSON text; objects and arrays as
  compact JSON text. Absent or null is null.

Null, empty or blank payloads, JSON ``null``, arrays, single-quoted and cut-off JSON are
rejected. Everything runs inside whole-stage code generation: one ``from_json`` pass with
every field read as text, plus ``json_object_keys`` for the member names. Both are
produced once per row by a one-row generator (``inline``); as plain projections the
optimizer would inline ``from_json`` into every predicate that reads a field and parse
each payload several times.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
INT_TEXT = r"^-?[0-9]+\z"
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
# Epoch milliseconds representable as a Spark timestamp (years 0001 to 9999).
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
}

CHAT_SPEC = {"uid": "int", "snick": "text", "content": "text", "date": "date", "rid": "int"}
GIFT_SPEC = {"uid": "int", "gid": "int", "nickName": "text", "giftName": "text", "rid": "int",
             "bid": "text", "sid": "int", "time": "millis", "giftType": "int"}


def _text_schema(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields]
                        + [T.StructField(CORRUPT, T.StringType())])


def _millis(raw: Column) -> tuple[Column, Column]:
    n = raw.try_cast("bigint")
    in_range = n.between(MIN_MILLIS, MAX_MILLIS)
    ok = raw.rlike(INT_TEXT) & n.isNotNull() & in_range
    return ok, F.when(ok, F.timestamp_millis(n))


def _field(raw: Column, kind: str) -> tuple[Column, Column]:
    """(valid, value) for one raw text field."""
    if kind == "text":
        return F.lit(True), raw
    if kind == "int":
        n = raw.try_cast("int")
        ok = raw.isNull() | (raw.rlike(INT_TEXT) & n.isNotNull())
        return ok, F.when(raw.isNull(), F.lit(0)).otherwise(n)
    if kind == "millis":
        m_ok, m_val = _millis(raw)
        return raw.isNull() | m_ok, m_val
    if kind == "date":
        m_ok, m_val = _millis(raw)
        iso = F.when(raw.rlike(ISO_INSTANT), raw.try_cast("timestamp"))
        ok = raw.isNull() | m_ok | iso.isNotNull()
        return ok, F.coalesce(m_val, iso)
    raise ValueError(f"unknown field kind {kind!r}")


def decode_json(df: DataFrame, text_col: str, spec: Mapping[str, str], *,
                allow_unknown: bool = False, ok_col: str = "decoded") -> DataFrame:
    """Add one typed column per field of ``spec`` and a boolean ``ok_col``.

    ``ok_col`` is true exactly for payloads that pass the strict rules; typed columns of
    rejected rows carry no meaning.
    """
    fields = list(spec)
    parsed = F.from_json(F.col(text_col), _text_schema(fields), JSON_OPTIONS)
    keys = F.json_object_keys(F.col(text_col))
    tmp_p, tmp_k = "__payload", "__members"
    out = df.select("*", F.inline(F.array(F.struct(parsed.alias(tmp_p), keys.alias(tmp_k)))))
    ok = (F.col(tmp_p).isNotNull() & F.col(f"{tmp_p}.{CORRUPT}").isNull() & F.col(tmp_k).isNotNull())
    if not allow_unknown:
        known = F.array(*[F.lit(f) for f in fields])
        ok = ok & (F.size(F.array_except(F.col(tmp_k), known)) == 0)
    typed = []
    for name, kind in spec.items():
        valid, value = _field(F.col(f"{tmp_p}.{name}"), kind)
        ok = ok & valid
        typed.append(value.alias(name))
    keep = [c for c in df.columns if c not in spec and c != ok_col]
    return out.select(*keep, *typed, F.coalesce(ok, F.lit(False)).alias(ok_col))
