"""Language, near duplicates, recurring lines, benchmark passages: against plain versions."""

import sys
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

import plain
from conftest import data_dir
from livetally.llm import decontamination, language, line_dedup, near_duplicates, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, texts, extra=""):
    rows = [(i, t, None, "a", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def stored(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()}


# Made-up texts: null, empty, white space only, one word, non-ASCII capitals, odd spaces, repeats.
ODD = [None, "", " \n\t", "Word", "word", "WORD two", "É a b c", "é a b c", "a b c d e", "x " * 5000, "x " * 5000, "\x1c a b", "\x00"]


def test_fingerprints_and_groups_match_all_pairs(spark, stored):
    texts = ODD + [stored[i].text for i in sorted(stored)] + [stored[0].text + " more", stored[1].text.upper()]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    want = {i: plain.simhash(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == plain.groups(want)


def test_a_text_longer_than_one_piece_has_the_same_fingerprint(monkeypatch):
    text = " ".join(str(i * i % 97) for i in range(3000))
    monkeypatch.setattr(near_duplicates, "PIECE_BYTES", 100)
    assert near_duplicates._simhash(text, 3) % 2**64 == plain.simhash(text)


@pytest.mark.parametrize("max_bits", [0, 1, 2])
def test_links_connect_exactly_the_fingerprints_within_reach(spark, max_bits):
    # a chain one bit apart, a ball around one value, its far side, and both extreme values
    prints = {0, 1, 3, 7, 15, 1 << 40, 3 << 40, 7 << 40, (1 << 40) | 1, -1, -2, -(1 << 63), 0x5555, 0x5556, 0x555A}
    df = spark.createDataFrame([(x,) for x in prints], "p long")
    links = near_duplicates.fingerprint_links(df, max_bits)
    from livetally.llm.components import connected_components
    from livetally.session import new_scratch_dir
    roots = {r.node: r.root for r in connected_components(links, new_scratch_dir(spark, "test")).collect()}
    want = plain.groups({x: x % 2**64 for x in prints}, max_bits)
    assert {x: roots.get(x, x) for x in prints} == want


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (3, "A b c d", 2), (None, "a b c d", 3), (None, "other words here now", 4), (9, "z y x w v", 5), (9, "z y x w v", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, root int")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.root for r in kept.collect()) == [2, 4, 5]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_recurring_lines_match_the_plain_version(spark, stored):
    texts = ODD + [stored[i].text for i in sorted(stored)] + [f"  Common LINE\t\nown {i}\n\nÉtat" for i in range(9)] + ["common line\ncommon line", "x\néTAT"]
    docs = table(spark, texts)
    marked = line_dedup.with_drops(docs).select("row.doc_id", line_dedup.count_drops(F.col("drops")), line_dedup.kept_text(F.col("row.text"), F.col("drops")))
    want = plain.line_drops(texts)
    assert {i: (n, kept) for i, n, kept in marked.collect()} == {i: w[1:] for i, w in enumerate(want)}
    kept = {r.doc_id: (r.text, r.n_chars) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert kept == {i: (w[2], len(w[2])) for i, w in enumerate(want)}


def test_first_occurrence_of_a_line_can_stay(spark):
    docs = table(spark, ["same\nown " + str(i) + "\nSame" for i in range(12)])
    kept = [r.text for r in line_dedup.drop_repeated_lines(docs, keep_first=True).collect()]
    assert len(kept) == 12 and sum("ame" in t for t in kept) == 1


def test_lines_of_long_texts_keep_their_place(spark):
    texts = ["\n".join(["common" if i % 3 == 0 else f"{d} {i}" for i in range(300)]) for d in range(10)]
    assert {r.text for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()} == {w[2] for w in plain.line_drops(texts)}


def test_benchmark_passages_match_the_plain_version(spark, stored):
    long_item = " ".join(f"w{i}" for i in range(30))
    items = [(1, long_item), (2, "Short, item: É!"), (2, "Short, item: É!"), (3, None), (4, "..."), (5, "w3 w4"), (None, "lonely words"), (10, long_item[20:80])]
    w = long_item.split()
    texts = ODD + [stored[i].text for i in range(60)] + [
        " ".join(w[4:17]), " ".join(w[4:16]), "pre " + " - ".join(w[2:25]).upper() + " post" * 400, "a short item É b short item é", "short item e",
        "W3, w4 w3 w4", "lonely words", " ".join(w[:13] + ["x"] + w[13:26])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = table(spark, texts)
    want = {i: x for i, x in enumerate(plain.benchmark_hits(texts, items))}
    hits = {k: (n, items) for k, n, items in docs.select("doc_id", F.xxhash64("doc_id", "text", F.col("text").isNull()).alias("key")).join(
        decontamination.benchmark_hits(docs, bench), "key").select("doc_id", "n_hit", "items").collect()}
    assert {i: hits.get(i, (0, [])) for i in want} == {i: (n, [x for x in ids if x != "None"]) for i, (_, n, ids) in want.items()}
    assert {i: n for i, n in docs.select("doc_id", decontamination.word_count(F.col("text"))).collect()} == {i: x[0] for i, x in want.items()}
    kept = {r.doc_id for r in decontamination.drop_contaminated(docs, bench).collect()}
    assert kept == {i for i, (n, hit, _) in want.items() if not (hit and 20 * hit >= n)}
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == len(texts)


def test_queries_on_stored_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    texts = [r.text for r in docs]
    lines = [(r.doc_id, a, b, plain.sha256(c)) for r, (a, b, c) in zip(docs, plain.line_drops(texts))]
    assert sorted(map(tuple, queries.document_line_drops(spark, folder).collect())) == sorted(lines)
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    hits = [(r.doc_id, n, hit, len(ids), plain.sha256(",".join(ids)), hit > 0 and 20 * hit >= n)
            for r, (n, hit, ids) in zip(docs, plain.benchmark_hits(texts, items))]
    assert sorted(map(tuple, queries.document_benchmark_hits(spark, folder).collect())) == sorted(hits)


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.document_languages(spark, folder).collect()
    assert len(got) == len(truth)
    held = [r for r in got if r.held_out]
    assert {r.doc_id for r in held} == {i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2}
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got)


def test_language_of_odd_texts(spark):
    known = {"en": b"the cat and the dog went to the house " * 20, "de": b"der hund und die katze gingen in das haus " * 20}
    texts = ODD + ["123 !?", "the dog and the cat", "der hund und das haus" * 3000]
    got = {r.doc_id: r.x for r in table(spark, texts).select("doc_id", language.detect_language(F.col("text"), known).alias("x")).collect()}
    has_letter = {i: any(map(str.isalpha, t or "")) for i, t in enumerate(texts)}
    assert all((x.lang_pred == "und") != has_letter[i] for i, x in got.items())
    assert all(x.rejected and x.score == 0 for x in got.values() if x.lang_pred == "und")
    assert [got[i].lang_pred for i in (len(texts) - 2, len(texts) - 1)] == ["en", "de"]
    nothing = language.learn_dictionaries(table(spark, ["no label"]))
    assert nothing == {}
    assert table(spark, ["x"]).select(language.detect_language(F.col("text"), nothing).alias("x")).first().x.lang_pred == "und"
