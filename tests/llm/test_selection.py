"""Filter audits, packing and hard negatives against brute-force versions over small made-up rows."""

import os
import random
import sys
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

import plain
from conftest import data_dir
from livetally.llm import filter_audit, hard_negatives, packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

# Made-up texts: null, empty, copies, odd characters, long ones.
LONG = " ".join(f"word{i}" for i in range(220))
ODD = [None, "", LONG, LONG, LONG + " $", "a " * 300, "A" + LONG[:20], "\x1c \x00 é", "w" * 30_000, (LONG + "\n") * 300, LONG.upper(), "<|endoftext|>"]


def plain_audit(docs, labels):
    """``docs``: (id, text, source); ``labels``: (id, quality, toxic)."""
    good, toxic = ({i for i, *label in labels if label[at] == 1} for at in (0, 1))
    failed = []
    for i, text, _ in docs:
        text = text or ""
        words = plain.words(text)
        failed.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                       "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text),
                       "E": i is not None and any((t or "") == text and j is not None and j < i for j, t, _ in docs)})
    out = {}
    for part in {source or "" for _, _, source in docs}:
        of_filter = Counter()
        for order in permutations("ABCDE"):
            left = {n for n, d in enumerate(docs) if (d[2] or "") == part}
            everyone = set(left)
            for step, f in enumerate(order, 1):
                fails = {n for n in everyone if failed[n][f]}
                here = fails & left
                only = sum(sum(failed[n].values()) == 1 for n in fails)
                of_filter[f] += len(here)
                out[part, "".join(order), step] = (len(left - here), len(here), len(fails - here), only,
                                                   sum(docs[n][0] in good for n in here), sum(docs[n][0] in toxic for n in here))
                left -= here
        for key in out:
            if key[0] == part:
                out[key] += (of_filter[key[1][key[2] - 1]],)
    return out


def audited(docs, labels):
    rows = filter_audit.audit_filters(docs, labels).collect()
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in filter_audit.COUNTS) for r in rows}
    assert len(got) == len(rows)
    return got


def test_filter_audit_matches_the_plain_version(spark):
    docs = [(i, t, s) for i, (t, s) in enumerate(zip(ODD * 3, ["web", None, "", "books"] * 9))] + [(3, LONG, "web"), (None, LONG, "web"), (2, "other", "web")]
    labels = [(i, i % 3 % 2, i % 4 == 0) for i in range(30)] + [(1, None, 1), (1, 1, None), (None, 1, 1)]
    labels = [(i, q, None if t is None else int(t)) for i, q, t in labels]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").withColumns({c: F.lit(1) for c in ("hash", "failed", "part", "key", "first", "good")})
    assert audited(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")) == plain_audit(docs, labels)


def test_filter_audit_of_no_documents_is_empty(spark):
    tables = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").limit(0) for t in ("documents", "labels"))
    assert not audited(*tables)


def test_bloom_filter_clears_most_unique_texts_and_no_copy(spark):
    hashes = spark.range(20_000).select(F.xxhash64(F.col("id") % 19_000).alias("hash"))
    crowded = filter_audit.crowded_cells(hashes, 20_000)
    left = {r.hash for r in hashes.where(filter_audit.maybe_repeated(F.col("hash"), crowded)).collect()}
    copies = {r.hash for r in hashes.groupBy("hash").count().where("count > 1").collect()}
    assert copies <= left and len(left) < 1_000 + 19_000 // 10


def tokens(spark, docs, capacity):
    return packing.packed_pieces(spark.createDataFrame(docs, "doc_id long, text string"), RANKS, capacity)


@pytest.mark.parametrize("capacity", [2048, 16])
def test_packed_sequences_hold_every_token_once(spark, capacity):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = [(i if i else None, t) for i, t in enumerate(ODD * 2)] + [(5, ODD[5])]
    packed = tokens(spark, docs, capacity).cache()
    rows = packed.orderBy("item").collect()
    made = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    packed.unpersist()
    by_doc, room = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 <= capacity
        assert made[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == r.ids
        room[r.sequence_id].append((r.offset, r.length))
        if r.piece:
            assert r.length == capacity and r.start == sum(map(len, by_doc[r.doc_id][-1])) // 4
            by_doc[r.doc_id][-1].append(bytes(r.ids))
        else:
            by_doc[r.doc_id].append([bytes(r.ids)])
    want = Counter((i, np.array([*known.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4").tobytes()) for i, t in docs)
    assert Counter((i, b"".join(pieces)) for i, texts in by_doc.items() for pieces in texts) == want
    for places in room.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))] and sum(n for _, n in places) <= capacity


def test_no_documents_give_no_sequences(spark):
    assert not tokens(spark, [], 2048).count()


def fewest_by_trying(lengths, capacity):
    """The least number of sequences, by trying every place for every piece."""
    best = len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i in {room: i for i, room in enumerate(rooms) if room >= lengths[at]}.values():
            place(at + 1, rooms[:i] + [rooms[i] - lengths[at]] + rooms[i + 1:])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_bound_never_exceeds_the_fewest_sequences():
    random.seed(3)
    met = 0
    for _ in range(300):
        capacity = random.choice([10, 12, 17])
        lengths = np.array(sorted((random.randint(1, capacity) for _ in range(random.randint(1, 9))), reverse=True))
        best, bound = fewest_by_trying(lengths.tolist(), capacity), packing.fewest_sequences(lengths, capacity)
        assert bound <= best <= packing.best_fit(lengths, capacity)[0].max() + 1
        met += bound == best
    assert met > 270


def test_blocks_with_a_gap_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", 40)
    random.seed(5)
    lengths = [random.choice([34, 35, 30, 33, 36, 26, 50, 100]) for _ in range(2_000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "item long, length long")
    placed = packing.place_pieces(pieces, 100).collect()
    used = Counter()
    for r in placed:
        used[r.sequence_id] += lengths[r.item]
    alone = packing._pack_blocks(pieces.where("length < 100"), sum(n < 100 for n in lengths), 100, 0).where("offset = 0").count()
    assert sorted(r.item for r in placed) == list(range(2_000)) and max(used.values()) <= 100
    assert packing.fewest_sequences(np.array(lengths), 100) <= len(used) < alone + lengths.count(100)


def plain_negatives(rows, anchors):
    """``rows``: (id, label, vector). For each anchor and positive the ranked negatives."""
    usable = [(i, label, np.floor(256 * np.array(v, dtype=float))) for i, label, v in rows
              if None not in (i, label, v) and None not in v and np.isfinite(np.array(v, dtype=float)).all()]
    out = set()
    for a, label, vector in {r[0]: r for r in sorted(usable, key=lambda r: (r[0], r[1], tuple(r[2])), reverse=True) if r[0] in anchors}.values():
        scored = sorted((-int(sum(x * y for x, y in zip(v, vector))), i, other) for i, other, v in usable if i != a)
        for positive, p, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, -s) for s, n, other in scored if other != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            out |= {(a, p, rank, n, -positive, s) for rank, (n, s) in enumerate(near[:10], 1)}
    return out


def mined(spark, rows, anchors):
    table = spark.createDataFrame(rows, "id long, label int, embedding array<float>").repartition(3)
    table = table.withColumns({"is_anchor": F.col("id").isin(list(anchors)), "score": F.lit(1), "anchor": F.lit(2)})
    return sorted(map(tuple, hard_negatives.mine_negatives(table, "is_anchor").collect()))


@pytest.mark.parametrize("block, chunk", [(2048, 4096), (7, 50)])
def test_hard_negatives_match_the_plain_version(spark, monkeypatch, block, chunk):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", chunk)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), [float(x) for x in np.float32(centres[i % 6] + rng.normal(size=8) * rng.choice([0.05, 0.5]))]) for i in range(400)]
    rows += [(1000 + i, i % 4, rows[i // 3][2]) for i in range(60)]
    # made-up odd rows: nulls, values that aren't finite, short, empty and zero vectors
    rows += [(2000, None, [1.0] * 8), (2001, 1, None), (2002, 1, [1.0, None]), (2003, 1, [float("nan")] * 8), (None, 1, [1.0] * 8),
             (2004, 1, [float("inf")] * 8), (2005, 1, [1.0, 2.0]), (2006, 2, []), (2007, 2, [0.0] * 8), (2008, 3, [-1.0] * 9)]
    anchors = {*range(0, 400, 20), 1000, 2001, 2004, 2005, 2007}
    assert mined(spark, rows, anchors) == sorted(plain_negatives(rows, anchors))


def test_no_anchors_or_rows_give_no_negatives(spark):
    assert mined(spark, [], {1}) == mined(spark, [(1, 1, [1.0])], {2}) == mined(spark, [(1, 1, [1.0])], {1}) == []


def test_bounds_leave_far_rows_unscored(spark):
    """Anchors close to each other, in data of few directions: most rows are cleared by their bounds."""
    import pyarrow as pa
    rng = np.random.default_rng(4)
    vectors = np.repeat(np.eye(16), 50, axis=0) + rng.normal(size=(800, 16)) / 1000
    tree = hard_negatives.span_anchors(pa.table({"id": list(range(0, 800, 5)), "label": [0] * 160, "embedding": vectors[::5].tolist()}))
    low = np.full((160, 1), 50_000.0)
    search = hard_negatives.WindowSearch(tree, low, low + 50_000, 10, same_label=False)
    scored = []
    search._meets = lambda a, least, most, check=search._meets: scored.append(np.sum(least == most)) or check(a, least, most)
    search.add(np.arange(800), np.ones(800, dtype=np.int64), np.floor(256 * vectors))
    assert sum(scored) < 160 * 800 / 4
