"""Quality and language-model scores, source mixes: exact parts against plain versions, the rest on held-out rows."""

import math
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))

import plain
from conftest import data_dir
from livetally.llm import language_model, mixing, quality_rules, queries, weak_labels

# Made-up texts: null, empty, white space, repeats, odd characters.
ODD = [None, "", " \n\t\n", "one", "a b c d e f g h a b c d e f g h i", "x " * 4000, "é É # $\n\n a\na\n a", "A a A", "\x1c \x00 b", "w" * 300_000]


def table(spark, texts, **more):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")


def rule_counts(text):
    text = text or ""
    words = plain.words(text)
    lines = [x for x in text.split("\n") if plain.words(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))


def test_quality_measures_match_the_plain_version(spark):
    texts = ODD + [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").collect()]
    got = table(spark, texts).select("doc_id", quality_rules.measures(F.col("text"), np.zeros(quality_rules.BUCKETS)).alias("m")).collect()
    assert {r.doc_id: tuple(r.m)[:5] for r in got} == {i: rule_counts(t) for i, t in enumerate(texts)}


def test_quality_rules_keep_good_documents_and_drop_junk(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.document_quality_rules(spark, folder).collect() if r.doc_id in labels]
    good = [r.kept for r in rows if labels[r.doc_id] == 1 and not r.base_failed]
    junk = [r.kept for r in rows if labels[r.doc_id] == 0]
    assert sum(good) >= 0.99 * len(good) and sum(junk) <= 0.05 * len(junk)


def test_likelihood_ratio_needs_trusted_documents(spark):
    docs = table(spark, ["a b", "c d"]).withColumn("trusted", F.lit(None).cast("boolean"))
    assert not quality_rules.learn_ratio(docs, "trusted").any()
    assert not quality_rules.learn_ratio(docs.limit(0), "trusted").any()
    ratio = quality_rules.learn_ratio(docs.withColumn("trusted", F.col("text") == "a b"), "trusted")
    a, c = docs.orderBy("doc_id").select(quality_rules.measures(F.col("text"), ratio).alias("m")).collect()
    assert a.m.ratio > 0 > c.m.ratio


def test_weak_labels_agree_with_true_ones_they_never_saw(spark):
    folder = data_dir("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in queries.document_quality(spark, folder).collect() if r.doc_id in labels]
    assert sum(r.kept == bool(labels[r.doc_id]) for r in rows) >= 0.97 * len(rows)


def test_estimated_accuracies_find_the_weak_labeller():
    # made-up votes: 1,000 documents, 30 % bad; the first two labellers are right 9 times in 10, the third 6 times
    rng = np.random.default_rng(0)
    bad = rng.random(1000) < 0.3
    votes = Counter("".join("+-"[int(b ^ (rng.random() > p))] for p in (0.9, 0.9, 0.6)) for b in bad)
    good, right = weak_labels.estimate(votes)
    assert right[:2].min() > 0.8 > right[2]
    assert good["+++"] > 0.8 > 0.2 > good["---"]
    assert weak_labels.estimate({})[0] == {}


def test_quality_scores_of_odd_texts(spark):
    docs = table(spark, ODD)
    weights = weak_labels.learn_quality(docs)
    scores = [r[0] for r in docs.select(weak_labels.quality(F.col("text"), weights)).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert not weak_labels.learn_quality(docs.limit(0)).any()


def base_scores(texts, training):
    tokens = [plain.words(plain.small(t)) + [None] for t in texts]
    count = Counter(w for t, use in zip(tokens, training) if use for w in t)
    n, v = sum(count.values()), len(count)
    return [(len(t), sum(w in count for w in t), n, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t)) for t in tokens]


@pytest.mark.parametrize("frequent", [1 << 18, 40, 0])
def test_word_frequencies_match_the_plain_version(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    texts = ODD + ODD[:3] + [r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(80).collect()]
    training = [i % 7 != 2 for i in range(len(texts))]
    docs = table(spark, texts).withColumn("learnt", F.col("doc_id") % 7 != 2)
    got = sorted(language_model.score_texts(docs, "learnt").collect())
    want = base_scores(texts, training)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [w[:3] for w in want]
    assert [r.base_score for r in got] == pytest.approx([w[3] for w in want], rel=1e-9)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_model_beats_word_frequencies_on_held_out_documents(spark):
    rows = queries.document_log_probabilities(spark, data_dir("sf0.01")).collect()
    held = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held} == {r.doc_id for r in rows if zlib.crc32(str(r.doc_id).encode()) % 7 == 2}
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_scores_without_training_texts(spark):
    docs = table(spark, ["a b"]).withColumn("learnt", F.lit(False))
    (row,) = language_model.score_texts(docs, "learnt").collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)
    assert language_model.score_texts(docs.limit(0), "learnt").count() == 0


def sources(spark):
    # made-up sources of 3,000, 300 and 30 documents with ten words each, one without a name, one without words
    rows = [(i, "w " * 10, s) for i, s in enumerate(["big"] * 3000 + ["mid"] * 300 + ["small"] * 30 + [None] * 30 + ["empty"] * 5)]
    rows = [(i, None if s == "empty" else t, s) for i, t, s in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_the_repetition_limit_and_its_weights(spark):
    mix = mixing.mixed(sources(spark), max_repeats=4.0).select("row.*", "n_tokens", "weight", "pass", "place").collect()
    drawn = Counter()
    for r in mix:
        drawn[r.source] += r.n_tokens
    assert "empty" not in drawn
    weights = {r.source: r.weight for r in mix}
    assert sum(weights.values()) == pytest.approx(1)
    assert all(abs(drawn[s] - weights[s] * 33600) <= 20 for s in drawn)
    assert drawn["small"] / 300 == pytest.approx(4, abs=0.1) and max(Counter(r.doc_id for r in mix).values()) <= 4
    once = {(r.doc_id, r["pass"]) for r in mix}
    assert len(once) == len(mix)


def test_mix_meets_a_target_entropy(spark):
    mix = mixing.mixed(sources(spark), max_repeats=1000.0, min_entropy=1.5).select("row.source", "weight").distinct().collect()
    assert -sum(r.weight * math.log2(r.weight) for r in mix) == pytest.approx(1.5, abs=1e-4)


def test_what_one_source_cannot_give_is_shared_out(spark):
    mix = mixing.mixed(sources(spark), max_repeats=4.0, min_entropy=1.5)
    drawn = {r.source: (r.n, r.weight) for r in mix.groupBy("row.source").agg(F.sum("n_tokens").alias("n"), F.first("weight").alias("weight")).collect()}
    total = sum(n for n, _ in drawn.values())
    assert drawn["small"][0] == pytest.approx(1200, abs=20) and total == pytest.approx(33600, abs=60)
    assert all(n == pytest.approx(weight * total, abs=30) for n, weight in drawn.values())
    # no source may be read again, and twice the tokens are asked for
    assert mixing.mixed(sources(spark), budget_tokens=67200, max_repeats=1.0).agg(F.sum("n_tokens")).first()[0] == pytest.approx(33600, abs=20)


def test_mix_of_a_small_budget_and_of_nothing(spark):
    docs = sources(spark)
    mix = mixing.mixed(docs, budget_tokens=1000)
    assert abs(mix.agg(F.sum("n_tokens")).first()[0] - 1000) <= 40
    assert mixing.mixed(docs.limit(0)).count() == 0
    assert mixing.mixed(docs.where("source = 'empty'")).count() == 0
