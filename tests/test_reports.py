"""Best-path segmentation, period boards, the totals audit and joins without a shuffle."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from conftest import data_dir
from livetally import entrypoints as jobs
from livetally.functions.tokens import best_path
from livetally.plans import chat, periods
from livetally.sources.log import read_log, read_log_stream
from livetally.sources.tables import read_table
from livetally.streaming.audit import differing_totals, recounted_totals, stored_totals
from livetally.streaming.boards import run_until_done
from livetally.streaming.jobs import start_live_boards


def best_of_all_choices(text, words):
    """Tries every choice of words that don't overlap."""
    spans = [(a, b) for a in range(len(text)) for b in range(a + 1, len(text) + 1) if text[a:b] in words]
    choices = [c for n in range(len(text) + 1) for c in combinations(spans, n) if all(x[1] <= y[0] for x, y in zip(c, c[1:]))]

    def value(choice):
        product = 1
        for a, b in choice:
            product *= b - a
        return sum(b - a for a, b in choice), -len(choice), product, [(b, b - a) for a, b in reversed(choice)]
    tokens, at = [], 0
    for a, b in max(choices, key=value):
        tokens += [text[at:a]] * (a > at) + [text[a:b]]
        at = b
    return tokens + [text[at:]] * (at < len(text))


def test_best_path_equals_trying_all_choices():
    random.seed(11)
    assert best_path("一二三四五六", frozenset(["一二三", "一二三四", "四五六"]), 4) == ["一二三", "四五六"]
    for _ in range(400):
        words = frozenset("".join(random.choices("一二三", k=random.randint(1, 4))) for _ in range(random.randint(0, 6)))
        text = "".join(random.choices("一二三", k=random.randint(0, 8)))
        assert best_path(text, words, max(map(len, words), default=0)) == best_of_all_choices(text, words), (text, words)


def test_best_path_only_changes_chinese_words(spark):
    folder = data_dir("odd")
    latin = F.col("word").rlike(r"^\P{IsHan}+$")
    best, longest = (Counter(r.word for r in job(spark, folder).where(latin).collect()) for job in (jobs.chat_tokens_best_path, jobs.chat_tokens_dictionary))
    assert best == longest and best


def test_period_boards_equal_exact_counts(spark, scratch):
    log = read_log(spark, f"{data_dir('odd')}/topic_log.parquet")
    periods.load_word_days(log, scratch)
    # loading one day again leaves the others as they are
    day = log.agg(F.min(F.to_date("timestamp"))).first()[0]
    periods.load_word_days(log.where(F.to_date("timestamp") == day), scratch)
    got = periods.period_boards(periods.read_word_days(spark, scratch), span_days=2).collect()
    per_day = {}
    for r in chat.word_items(log).groupBy(F.to_date("timestamp").alias("day"), "word").count().collect():
        per_day.setdefault(r.day, Counter())[r.word] += r["count"]
    want = set()
    for day, counts in per_day.items():
        both = counts + next((c for d, c in per_day.items() if (day - d).days == 1), Counter())
        want |= {(day, i, w, n) for i, (w, n) in enumerate(sorted(both.items(), key=lambda x: (-x[1], x[0].encode()))[:10], 1)}
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_audit_finds_what_a_stopped_job_has_not_counted(spark, scratch, tmp_path):
    log = read_log(spark, f"{data_dir('sf0.001')}/topic_log.parquet")
    stored = read_table(spark, data_dir("sf0.001"), "gift_dictionary")
    folder, counted = str(tmp_path), log.where("offset % 10 > 0")

    def run(rows):
        rows.coalesce(1).write.mode("append").parquet(folder)
        run_until_done(start_live_boards(spark, read_log_stream(spark, folder), stored, out=f"{scratch}/out", checkpoint=f"{scratch}/cp",
                                         trigger={"availableNow": True}))
        return differing_totals(stored_totals(spark, f"{scratch}/cp"), recounted_totals(log, stored))

    found = {(r.board, r.item): (r.live_n, r.log_n) for r in run(counted).collect()}
    part, whole = ({(r.board, r.item): r.n for r in recounted_totals(x, stored).collect()} for x in (counted, log))
    assert found == {k: (part.get(k, 0), n) for k, n in whole.items() if part.get(k, 0) != n} and {b for b, _ in found} == {"words", "rooms", "users", "gifts"}
    assert run(log.where("offset % 10 = 0")).isEmpty()
