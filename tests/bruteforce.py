"""Plain-Python versions of the decoding, tokenizing and counting rules.

They run row by row on small tables and serve as the independent answer the Spark plans
are checked against.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import regex

INT_RE = re.compile(r"-?[0-9]+\Z")
ISO_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\Z")
WORD_RE = regex.compile(r"[\p{L}\p{N}]+")
CHAT = {"uid": "int", "snick": "text", "content": "text", "date": "date", "rid": "int"}
GIFT = {"uid": "int", "gid": "int", "nickName": "text", "giftName": "text", "rid": "int",
        "bid": "text", "sid": "int", "time": "millis", "giftType": "int"}
REJECT = object()


def _reject_constant(name):
    raise ValueError(name)


def _int(v):
    if v is None:
        return 0
    if isinstance(v, bool):
        return REJECT
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INT_RE.match(v):
        n = int(v)
    else:
        return REJECT
    return n if -2**31 <= n < 2**31 else REJECT


def _millis(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return REJECT
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and INT_RE.match(v):
        n = int(v)
    else:
        return REJECT
    if not -62135596800000 <= n <= 253402300799999:
        return REJECT
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=n)


def _date(v):
    m = _millis(v)
    if m is not REJECT:
        return m
    if isinstance(v, str) and ISO_RE.match(v):
        try:
            return dt.datetime.fromisoformat(v).astimezone(dt.timezone.utc)
        except ValueError:
            return REJECT
    return REJECT


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


KINDS = {"int": _int, "millis": _millis, "date": _date, "text": _text}


def decode(value: bytes | None, spec: dict, allow_unknown: bool = False):
    """The decoded field dict, or None when the payload is rejected."""
    if value is None:
        return None
    text = value.decode("utf-8", errors="replace")
    body = text.lstrip(" \t\r\n")
    if not body.startswith("{"):
        return None
    try:
        obj, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    if not allow_unknown and set(obj) - set(spec):
        return None
    out = {}
    for name, kind in spec.items():
        v = KINDS[kind](obj.get(name))
        if v is REJECT:
            return None
        out[name] = v
    return out


def words(content: str | None) -> list[str]:
    if not content:
        return []
    return [w for w in WORD_RE.findall(content.lower()) if len(w) > 2]


def records(path: str, topic: str) -> list[dict]:
    """Distinct records of one topic, by (partition, offset)."""
    seen = {}
    for r in pq.read_table(path).to_pylist():
        if r["topic"] == topic:
            seen[(r["partition"], r["offset"])] = r
    return list(seen.values())


def chat_messages(path: str) -> list[tuple[dict, dict]]:
    out = []
    for r in records(path, "dy_danmu"):
        d = decode(r["value"], CHAT)
        if d is not None:
            out.append((r, d))
    return out


def word_counts(path: str) -> Counter:
    c: Counter = Counter()
    for _, d in chat_messages(path):
        c.update(words(d["content"]))
    return c


def sender_counts(path: str) -> Counter:
    return Counter(d["snick"] for _, d in chat_messages(path))


def room_counts(path: str) -> Counter:
    return Counter(None if r["key"] is None else r["key"].decode("utf-8", errors="replace")
                   for r in records(path, "dy_danmu"))


def top(counter: Counter, k: int) -> list[tuple]:
    """(key, n) by n desc, key asc by code point, null last; cut at k."""
    items = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    return items[:k]


HAN_STRETCH = regex.compile(r"\p{Han}+|\P{Han}+")


def dictionary_words(content: str | None, vocab: set, longest: int) -> list[str]:
    """Runs split into Han / non-Han stretches; Han stretches by forward longest match."""
    if not content:
        return []
    out = []
    for run in WORD_RE.findall(content.lower()):
        for part in HAN_STRETCH.findall(run):
            if not regex.match(r"\p{Han}", part):
                out.append(part)
                continue
            i, pending = 0, None
            while i < len(part):
                hit = next((n for n in range(min(longest, len(part) - i), 0, -1) if part[i:i + n] in vocab), 0)
                if hit:
                    if pending is not None:
                        out.append(part[pending:i])
                        pending = None
                    out.append(part[i:i + hit])
                    i += hit
                else:
                    pending = i if pending is None else pending
                    i += 1
            if pending is not None:
                out.append(part[pending:])
    return [w for w in out if len(w) > 2]


DAY_MICROS = 86_400_000_000


def pair_readings(readings, state, offset_us):
    """Pair one vehicle's readings, (read_us, position) in arrival order, against its state.

    Returns (rows, new_state); rows are (read_us, position_m, distance_km, hours, speed_kmh).
    """
    rows = []
    if state is not None:
        period, last_us, last_pos, positions = state
        positions = list(positions)
    else:
        period = last_us = last_pos = None
        positions = []
    for read_us, pos in readings:
        p = (read_us - offset_us) // DAY_MICROS
        if period is not None and p > period:
            period = last_us = last_pos = None
            positions = []
        if period is not None:
            if p < period or read_us < last_us or (read_us == last_us and pos in positions):
                continue
            hours = (read_us - last_us) / 3_600_000_000
            distance = (pos - last_pos) / 1000
            rows.append((read_us, pos, distance, hours, distance / hours if hours else None))
            positions = positions + [pos] if read_us == last_us else [pos]
        else:
            period, positions = p, [pos]
        last_us, last_pos = read_us, pos
    new_state = None if period is None else (period, last_us, last_pos, positions)
    return rows, new_state
