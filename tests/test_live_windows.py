"""Current boards of sliding windows against a plain count, refresh by refresh."""

import datetime as dt
import random
from collections import Counter

from livetally.streaming.boards import start_window_top

START = dt.datetime(2026, 11, 6, tzinfo=dt.timezone.utc)
SCHEMA = "timestamp timestamp, board string, item string"


def plain_newest(items, board, watermark):
    """End and top three of the newest window up to ``watermark`` that has items of ``board``."""
    for end in range(int(watermark) // 5 * 5, 0, -5):
        if inside := Counter(item for at, b, item in items if b == board and end - 60 <= at < end):
            ranked = sorted(inside.items(), key=lambda x: (-x[1], x[0] is None, x[0] or ""))[:3]
            return end, [(i, item, n) for i, (item, n) in enumerate(ranked, 1)]
    return None


def test_newest_windows_hold_each_item_once(spark, scratch):
    random.seed(3)
    # made-up items: a quiet gap before the third refresh, nothing new in the fourth, a board that falls silent
    spans = [(0, 43), (40.5, 95), (300, 301), (301, 301), (310, 380)]
    items, shown, watermark = [], {}, 0
    for n, (first, last) in enumerate(spans):
        new = [] if first == last else [(random.uniform(max(first, watermark + 0.01), last), random.choice("ab" if n < 2 else "a"),
                                         random.choice(["x", "y", "z", None, f"only-{n}-{i}"])) for i in range(150)]
        items += new
        spark.createDataFrame([(START + dt.timedelta(seconds=at), b, item) for at, b, item in new], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

        def publish(ranked, batch_id):
            rows = ranked.collect()
            for board in {r.board for r in rows}:
                of_board = sorted((r for r in rows if r.board == board), key=lambda r: r["rank"])
                assert len({r.window_end for r in of_board}) == 1
                end = of_board[0].window_end.astimezone(dt.timezone.utc) - START
                shown[board] = end.total_seconds(), [(r["rank"], r["item"], r.n) for r in of_board]

        stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in").withWatermark("timestamp", "0 seconds")
        query = start_window_top(stream, "item", group="board", k=3, newest_only=True, checkpoint=f"{scratch}/cp",
                                 publish=publish, trigger={"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
        watermark = int(max(at for at, _, _ in items) * 1000) / 1000
        assert shown == {board: plain_newest(items, board, watermark) for board in "ab"}
        # one row for each item, and one for each window of a board
        held = max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators)
        assert held <= 2 * 150 + 2 * 40
